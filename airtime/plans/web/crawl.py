"""Parse fetched robots.txt and sitemap files, which declare what search engines may crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import strip
from airtime.functions.urls import substring_after

ENTRY_KINDS = ("url", "sitemap")

_WHITESPACE = " \t"
_ENTRIES_SCHEMA = "array<struct<loc: string, lastmod: string>>"


def parse_robots_rules(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse each robots.txt into one row per rule: `line_no`, `directive` and `content`.

    Comments and non-rule lines are skipped; unknown directives are kept. Columns other than
    `body_col` are passed through.
    """
    passthrough_columns = [name for name in files.columns if name != body_col]
    lines = files.select(
        *passthrough_columns,
        F.posexplode(F.split(body_col, r"\r\n|\r|\n")).alias("_at", "_line"),
    )
    rule = F.substring_index("_line", "#", 1)
    rules = lines.select(
        *passthrough_columns,
        (F.col("_at") + 1).alias("line_no"),
        F.lower(strip(F.substring_index(rule, ":", 1), _WHITESPACE)).alias("directive"),
        strip(substring_after(rule, ":"), _WHITESPACE).alias("content"),
    )
    return rules.filter((F.col("directive") != "") & F.col("content").isNotNull())


def parse_sitemap_urls(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse each sitemap or sitemap index into one row per entry: `entry_kind`, `loc`, `lastmod`.

    `lastmod` is the date as written, with the time dropped. A non-XML body yields no rows. Columns
    other than `body_col` are passed through.
    """
    passthrough_columns = [name for name in files.columns if name != body_col]
    schema = ", ".join(f"{kind} {_ENTRIES_SCHEMA}" for kind in ENTRY_KINDS)
    document = F.from_xml(body_col, schema, {"ignoreNamespace": "true"})
    parsed = files.select(*passthrough_columns, document.alias("_xml"))
    entries_by_kind = F.stack(
        F.lit(len(ENTRY_KINDS)),
        *(arg for kind in ENTRY_KINDS for arg in (F.lit(kind), F.col("_xml")[kind])),
    )
    unpivoted = parsed.select(
        *passthrough_columns, entries_by_kind.alias("entry_kind", "_entries")
    )
    entries = unpivoted.select(*passthrough_columns, "entry_kind", F.inline("_entries"))
    return entries.withColumn("lastmod", F.col("lastmod").try_cast("date"))
