"""Queries that run each corpus operator on a full table, reducing long outputs to digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import chat, secrets, warc
from airtime.llm.decontamination import mark_contamination
from airtime.llm.embeddings import find_near_duplicate_vectors
from airtime.llm.jaccard import JaccardJoin
from airtime.llm.piece_files import read_piece_model
from airtime.llm.pieces import decode_ids, encode_texts
from airtime.llm.quality import fit_quality_model, score_quality
from airtime.llm.tables import read_labels, read_table
from airtime.llm.toxicity import fit_toxicity_model, score_toxicity
from airtime.llm.urls import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from airtime.session import resolve_output_dir

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's links and component within its label, at cosine similarity 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), 0.98, within="label"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document toxicity and find offending sentences, holding out 20% from training."""
    documents = read_table(spark, source, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_toxicity_model(
        documents, read_labels(spark, source, "toxic").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        *_prediction_columns(held_out, 0.5), "offending"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality, holding out 25% from training."""
    documents = read_table(spark, source, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_quality_model(
        documents, read_labels(spark, source, "quality").filter(~held_out)
    )
    return score_quality(documents, model).select(*_prediction_columns(held_out, 0.7))


def url_verdicts(
    pages: DataFrame, labelled_urls: DataFrame, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Allow or block each page using `rules`, falling back to a model fitted on `labelled_urls`."""
    classified = classify_urls(
        pages.select("page_id", "url"), fit_url_model(labelled_urls), rules
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def archived_pages(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Archive all pages under `target`, then read them back via the index and summarise each."""
    output_dir = resolve_output_dir(spark, target, "archives")
    streams_dir = f"{output_dir}/streams"
    indexed_dir = f"{output_dir}/indexed"
    warc.write_archives(read_table(spark, source, "pages"), streams_dir)
    failure = (
        warc.normalise_archives(spark, streams_dir, indexed_dir)
        .filter("error IS NOT NULL")
        .first()
    )
    if failure:
        raise OSError(f"{failure.source}: {failure.error}")

    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    digest = F.when(is_revisit, declared_digest).otherwise(
        warc.payload_digest(F.col("payload"))
    )
    return warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        digest.alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, then hash the turns and loss text parsed back from the output."""
    formatted = chat.format_reply_trees(chat.turns_to_reply_trees(conversations))
    loss_text = F.array_join(
        chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    parsed = formatted.withColumns(
        {"turns": chat.parse_turns(F.col("formatted")), "loss": loss_text}
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed.select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        _hash_texts(lines, "").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest of rule matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    documents = read_table(spark, source, "documents")
    kinds = [rule.kind for rule in secrets.SECRET_RULES]
    formats = secrets.learn_corpus_formats(documents)
    return secrets.scan_secrets(documents, formats, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        _hash_texts(format_spans(filter_by_kind(*kinds)), ",").alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's overlap with benchmark text and summarise the matching items."""
    tables = (read_table(spark, source, name) for name in ("documents", "benchmark"))
    return mark_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_texts(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def token_round_trip(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Encode each document with an EOS id and decode it again, using the `model` file."""
    tokenizer = read_piece_model(model)
    encoded = encode_texts(read_table(spark, source, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hash_texts(F.col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate component, at Jaccard 0.9 on 3-word shingles."""
    return JaccardJoin(read_table(spark, source, "documents"), 3, 0.9).components()


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _hash_texts(texts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(texts, separator), 256)
