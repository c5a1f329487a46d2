"""Synthetic test documents and shared assertions for document operators."""

import random
from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.build import make_df
from tests.compare import values

SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "...",
    "x",
    "\x00",
    "É\u00a0é 日本語。🙂",
    "\ufeffa",
    "a" * 30_000,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of two to four syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    """Generate text with 4 to 12 random words per sentence."""
    lengths = (rng.randint(4, 12) for _ in range(num_sentences))
    return " ".join(
        " ".join(words(rng, length)).capitalize() + "." for length in lengths
    )


def documents(texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential `doc_id` values starting at 0."""
    return make_df("doc_id long, text string", *enumerate(texts))


def labels(label_values: Sequence[int | None]) -> DataFrame:
    """Build a labels DataFrame with sequential `doc_id` values starting at 0."""
    return make_df("doc_id long, label int", *enumerate(label_values))


def collect_ordered(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect the values of `column`, ordered by `key`."""
    return df.select(key, column).toArrow().sort_by(key)[column].to_pylist()


def table(source_dir: str, name: str) -> list[dict]:
    """Read a sample table with PyArrow, bypassing Spark."""
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame, *columns: str) -> int:
    """Count the shuffle exchanges in the physical plan that include any of `columns`."""

    def count_exchanges(node) -> int:
        children = node.children()
        descendant_count = sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )
        has_column = not set(columns).isdisjoint(node.schema().fieldNames())
        return descendant_count + (node.nodeName() == "Exchange" and has_column)

    return count_exchanges(df._jdf.queryExecution().executedPlan().executedPlan())


def assert_preserves_columns(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame, column_names: str
) -> None:
    """Assert that the named extra columns, plus one that needs quoting, pass through unchanged."""
    extra_columns = [*column_names.split(), "a.b c"]
    result = operator(df.withColumns({name: F.lit(name) for name in extra_columns}))
    assert len(result.columns) == len(set(result.columns))
    assert set(values(result, *(f"`{name}`" for name in extra_columns))) == {
        tuple(extra_columns)
    }
