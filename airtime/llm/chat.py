"""Convert reply trees to formatted training conversations using only built-in Spark functions.

Each message is traced to its root by pointer doubling, so a depth of 1,000 takes ten self-joins.
These joins carry only ids and scores. Texts are joined to the selected branches at the end: in one
shuffle for a small tree, and in two for a large tree, which spreads it over many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.columns import bind_once, sanitize_utf8
from airtime.operators.columns import union_by_name
from airtime.operators.joins import broadcast_if_small, lookup_join, anti_join
from airtime.operators.ranking import top_k_per_group
from airtime.session import checkpoint_with_aggregate

# A turn is formatted as TURN_START, the role, a newline, the text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_POSITION_COLUMNS = ["rank_no", "leaf_id", "score", "position"]
_MAX_LONG = (1 << 63) - 1


def format_reply_trees(
    messages: DataFrame,
    *,
    branches: int = 1,
    trained_role: str = "assistant",
    split_above: int = 1000,
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each tree as one conversation each.

    `messages` has `tree_id`, `message_id`, `parent_id`, `score`, `role` and `text`; other columns
    are ignored. The result has `tree_id`, `rank_no`, `leaf_id`, `score`, `formatted` and
    `loss_spans`, the `start` and `end` code point offsets of each text from `trained_role`.

    Branches are ranked by `rank_branches`. A null role or text is treated as empty. Rows with a
    duplicate message id become consecutive turns, ordered by role and text. Only one conversation
    has to fit in a task: a tree with more than `split_above` rows is spread over many tasks, with
    the same result.
    """
    top_branches = rank_branches(messages, branches)
    text_columns = (sanitize_utf8(name).alias(name) for name in ("role", "text"))
    contents = messages.dropna(subset=_MESSAGE_KEY).select(*_MESSAGE_KEY, *text_columns)
    large_trees = (
        contents.groupBy("tree_id")
        .count()
        .filter(F.col("count") > split_above)
        .drop("count")
    )
    large_trees, num_large = checkpoint_with_aggregate(large_trees, F.count("*"))
    if not num_large:
        return _format_conversations(
            _join_turns_by_tree(top_branches, contents), trained_role
        )

    def filter_by_size(how: str) -> list[DataFrame]:
        return [
            lookup_join(df, broadcast_if_small(large_trees, num_large), "tree_id", how)
            for df in (top_branches, contents)
        ]

    turn_dfs = _join_turns_by_tree(*filter_by_size("left_anti")), lookup_join(
        *filter_by_size("left_semi"), _MESSAGE_KEY, "inner"
    )
    return union_by_name(
        [_format_conversations(turns, trained_role) for turns in turn_dfs]
    )


def rank_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Return each `message_id` on the top root-to-leaf paths, with its 1-based `position`.

    A branch is identified by `tree_id`, `rank_no` and `leaf_id`. Its `score` is the mean score of
    its messages, with null and NaN counted as 0. Ties go to the longer branch, then to the lower
    leaf id.

    A message whose parent is null or missing is a root. Messages with a null tree id or message id
    are dropped, as are those whose ancestors form a cycle and never reach a root. Rows with a
    duplicate id are merged using the minimum parent id and the maximum score.
    """
    score = F.zeroifnull(F.nanvl(F.col("score").cast("double"), F.lit(0.0)))
    edges = (
        messages.dropna(subset=_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(F.min("parent_id").alias("ancestor"), F.max(score).alias("total"))
        .withColumn("depth", F.lit(1).cast("long"))
    )
    rooted, levels = _build_ancestor_tables(edges)
    leaves = anti_join(
        rooted, levels[0], {"tree_id": "tree_id", "message_id": "ancestor"}
    )
    scored = leaves.selectExpr(
        *_MESSAGE_KEY, "total / depth AS score", "depth AS position"
    )
    top_leaves = top_k_per_group(
        scored, ["tree_id"], ["-score", "-position", "message_id"], branches
    )

    # Binary lifting: jumping ..., 4, 2, 1 steps from all nodes so far visits each ancestor once.
    path_nodes = top_leaves.withColumn("leaf_id", F.col("message_id"))
    for power, level in reversed(list(enumerate(levels[:-1]))):
        current = F.struct("message_id", "position")
        ancestor = F.expr(
            f"struct(ancestor AS message_id, position - {1 << power} AS position)"
        )
        expanded = F.inline(
            F.filter(F.array(current, ancestor), lambda node: node["position"] > 0)
        )
        joined = lookup_join(
            path_nodes, level.select(*_MESSAGE_KEY, "ancestor"), _MESSAGE_KEY
        )
        path_nodes = joined.select("tree_id", "rank_no", "leaf_id", "score", expanded)
    return path_nodes


def turns_to_reply_trees(conversations: DataFrame) -> DataFrame:
    """Convert a log of `conv_id`, `turn`, `role` and `text` to reply trees.

    Each message's parent is the previous turn. Turn numbers may have gaps and ties. Rows with a
    null turn number come last.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_LONG)).alias("message_id")
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), turn, "role", "text"
    )
    # Unlike a join, these windows are pruned from any plan that reads texts but not parent ids.
    turn_window = Window.partitionBy("tree_id").orderBy("message_id")
    previous_id = F.nullif(F.col("before"), F.col("message_id"))
    lagged = messages.withColumn("before", F.lag("message_id").over(turn_window))
    new_columns = {
        "parent_id": F.max(previous_id).over(turn_window),
        "score": F.lit(0.0),
    }
    return lagged.withColumns(new_columns).drop("before")


def escape_markers(text: Column) -> Column:
    """Escape turn markers by inserting one extra backslash between `<` and `|`."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    """Reverse `escape_markers`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the `role` and unescaped `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (F.get(F.split(turn, "\n", 2), index) for index in (0, 1))
        role = F.url_decode(F.substr(role, F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape_markers(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped texts covered by the loss mask."""

    # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
    # Each slice includes the preceding newline so that it never starts with a byte order mark.
    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = F.substr(
            encoded, 4 * span["start"] - 3, 4 * (span["end"] - span["start"] + 1)
        )
        return unescape_markers(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))

    return bind_once(
        F.encode(formatted, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )


def _join_turns_by_tree(top_branches: DataFrame, contents: DataFrame) -> DataFrame:
    """Attach the role and text to each position in `top_branches`, partitioned by tree.

    Uses a union and a window: a regular join would partition by message, so grouping by branch
    would shuffle the texts a second time.
    """
    positions = top_branches.select(
        *_MESSAGE_KEY, F.struct(*_BRANCH_POSITION_COLUMNS).alias("place")
    )
    combined = contents.unionByName(positions, allowMissingColumns=True).repartition(
        "tree_id"
    )
    with_positions = combined.withColumn(
        "places", F.collect_list("place").over(Window.partitionBy(*_MESSAGE_KEY))
    )
    return with_positions.filter("place IS NULL").select(
        "tree_id", "role", "text", F.inline("places")
    )


def _format_conversations(turns: DataFrame, trained_role: str) -> DataFrame:
    """Concatenate the turns of each branch into one `formatted` text with its `loss_spans`."""
    header = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turn = F.concat(header, "body", F.lit(TURN_END))
    turns = turns.withColumn("body", escape_markers(F.col("text"))).drop("text")
    turn_window = Window.partitionBy("tree_id", "rank_no").orderBy(
        "position", "role", "body"
    )
    running_length = F.sum(F.length(turn)).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.col("reached") - len(TURN_END)
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"))
    loss_span = F.when(F.col("role") == trained_role, span)
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("reached", turn.alias("turn")))
    )["turn"]
    return (
        turns.withColumn("reached", running_length)
        .groupBy("tree_id", "rank_no", "leaf_id", "score")
        .agg(
            F.array_join(sorted_turns, "").alias("formatted"),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
    )


def _build_ancestor_tables(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the messages that reach a root, and tables of each `ancestor` 1, 2, 4, ... steps up.

    `depth` and `total` are the length and summed score of a message's path so far. Only messages
    that have not reached their root take part in the next join. If an iteration resolves none of
    them, only cycles remain and the loop stops.
    """
    is_pending = F.col("ancestor").isNotNull()
    join_keys = {"tree_id": "tree_id", "ancestor": "message_id"}
    rooted, jump_tables, prev_pending = [], [], None
    while True:
        level, num_pending = checkpoint_with_aggregate(edges, F.count_if(is_pending))
        rooted.append(level.filter(~is_pending))
        jump_tables.append(level.filter(is_pending))
        if num_pending in (0, prev_pending):
            return union_by_name(rooted), jump_tables
        prev_pending = num_pending
        edges = lookup_join(
            jump_tables[-1],
            union_by_name([*rooted[:-1], level]),
            join_keys,
            suffix="_above",
        ).select(
            *_MESSAGE_KEY,
            F.col("ancestor_above").alias("ancestor"),
            *(
                (F.col(n) + F.zeroifnull(f"{n}_above")).alias(n)
                for n in ("total", "depth")
            ),
        )
