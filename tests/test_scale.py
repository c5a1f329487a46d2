"""Tests for data skew handling and filter pushdown in query plans."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.jobs import discover_jobs
from airtime.operators.intervals import join_streaming_intervals
from airtime.operators.joins import lookup_join, salted_lookup_join
from airtime.operators.ranking import deduplicate
from airtime.operators.sequences import pair_consecutive_rows, add_row_numbers
from airtime.plans.airings.lake import join_airings_to_catalogue
from airtime.plans.attribution.windows import AiringFilter, get_latest_airings
from airtime.plans.catalogue.advertisers import matched_encodings
from airtime.plans.catalogue.lake import build_encodings
from airtime.plans.definitions import load_sql_definition
from airtime.plans.web.lake import external_table_query
from airtime.sources.tables import RawTables
from airtime.streaming.copies import deduplicate_within_batches
from tests.compare import assert_same_rows, query, records

NUM_ROWS = 600_000

# Simulate cluster scale: disable automatic broadcast joins and lower the partition size thresholds.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def cluster(configure):
    configure(CLUSTER_SETTINGS)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(NUM_ROWS, numPartitions=16).withColumn(
        "k", F.nullif(key, F.lit(1))
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_task_fraction(df: DataFrame, *required_columns: str) -> float:
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*required_columns))
    )
    return max(row_count for _, row_count, _ in partition_stats_df.collect()) / NUM_ROWS


def test_deduplicate_drops_rows_before_shuffle(skewed):
    pre_shuffle_plan = get_physical_plan(deduplicate(skewed, ["k"], ["id"])).partition(
        "Exchange"
    )[2]
    assert re.search(r"WindowGroupLimit.*Partial", pre_shuffle_plan)


def test_lookup_join_on_deduplicated_dimension_splits_hot_key(skewed):
    dimension_df = deduplicate(
        skewed.withColumnRenamed("id", "first"), ["k"], ["first"]
    )
    assert (
        get_max_task_fraction(skewed.join(dimension_df, "k", "left"), "id", "first")
        > 1 / 3
    )
    assert (
        get_max_task_fraction(lookup_join(skewed, dimension_df, "k"), "id", "first")
        < 0.1
    )


def test_salted_join_splits_hot_key_without_aqe(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    dimension_df = spark.range(5000).selectExpr("id AS k", "-id AS negative")
    joined_df = salted_lookup_join(skewed, dimension_df, "k", ["id"], 8)
    assert get_max_task_fraction(joined_df, "id", "negative") < 0.17
    assert joined_df.filter("k = -negative").count() == skewed.dropna().count()


def test_streaming_interval_join_splits_burst_without_duplicating_rows(
    spark, skewed, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    points_df = skewed.withColumn("second", F.lit(7))
    intervals_df = spark.range(5000).selectExpr("id AS k", "0 AS start", "600 AS end")
    pairs_df = join_streaming_intervals(
        points_df, intervals_df, ["k"], at="second", start="start", end="end"
    )
    assert get_max_task_fraction(pairs_df, "id", "end") < 0.17
    assert pairs_df.count() == skewed.dropna().count()


def test_deduplicate_within_batches_keeps_distinct_rows_and_drops_most_duplicates(
    skewed,
):
    deduplicated_df = deduplicate_within_batches(skewed.select("k"))
    assert set(deduplicated_df.distinct().collect()) == set(
        skewed.select("k").distinct().collect()
    )
    assert deduplicated_df.filter("k = 0").count() < 100


def test_add_row_numbers_splits_hot_key(skewed):
    assert (
        get_max_task_fraction(add_row_numbers(skewed, ["k"], ["id"], "place"), "place")
        < 0.15
    )


@pytest.mark.parametrize(
    "position", ["id", "if(k = 0, 0, id)"], ids=["distinct", "copies"]
)
def test_pair_consecutive_rows_splits_hot_key(skewed, position):
    pairs_df = pair_consecutive_rows(
        skewed.withColumn("t", F.expr(position)), ["k"], ["t"]
    )
    assert get_max_task_fraction(pairs_df, "prev_t") < 0.2


@pytest.mark.parametrize(
    "name",
    [
        "sessions_around_airings",
        "detection_load_reconciliation",
        "keyword_call_performance",
        "active_purchase_orders",
        "session_traffic_source",
        "tv_attribution",
    ],
)
def test_jobs_use_only_equi_joins_and_native_expressions(
    spark, sample, name, monkeypatch
):
    monkeypatch.setattr("airtime.plans.attribution.credit.MOST_BROADCAST_KEYS", 0)
    plan = get_physical_plan(discover_jobs()[name](spark, sample))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)


def test_start_date_filter_is_pushed_down_and_unused_columns_are_pruned(spark, sample):
    plan = get_physical_plan(
        get_latest_airings(
            RawTables(spark, sample), AiringFilter(start=date(2024, 12, 1))
        )
    )
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(date_time", plan)
    assert "spot_estimate" not in plan and "tv_show_id" not in plan


def test_full_load_scans_detections_once_and_range_load_prunes_later_scan(
    spark, sample
):
    def get_detection_scans(*date_range: date) -> list[str]:
        catalogue_df = spark.range(9).toDF("encoding_id")
        plan = get_physical_plan(
            join_airings_to_catalogue(
                RawTables(spark, sample), catalogue_df, *date_range
            )
        )
        return re.findall(r"FileScan parquet \[(occurrence_id[^]]*)", plan)

    assert len(get_detection_scans()) == 1
    in_range_scan, later_scan = get_detection_scans(
        date(2024, 10, 1), date(2024, 11, 1)
    )
    assert "cost" in in_range_scan and re.findall(r"(\w+)#", later_scan) == [
        "occurrence_id",
        "date_time",
    ]


@pytest.mark.parametrize("build", [matched_encodings, build_encodings])
def test_wide_encodings_are_shuffled_once_to_deduplicate_and_once_to_join(
    spark, sample, build
):
    def count_wide_shuffles(node) -> int:
        children = node.children()
        child_shuffles = sum(
            count_wide_shuffles(children.apply(n)) for n in range(children.size())
        )
        return child_shuffles + (
            node.nodeName() == "Exchange" and "isci" in node.schema().fieldNames()
        )

    physical_plan = build(RawTables(spark, sample))._jdf.queryExecution().executedPlan()
    assert count_wide_shuffles(physical_plan.executedPlan()) == 2


def test_month_query_prunes_other_partitions(spark, awkward, target):
    files = external_table_query(spark, awkward, target=target).inputFiles()
    assert files and all("/year=2024/month=11/" in path for path in files)


@pytest.mark.parametrize(
    "name",
    [
        "detection_clone_expansion",
        "ip_location_transitions",
        "ip_stability_report",
        "encoder_invoice_run",
        "monthly_detail_counts",
        "invoice_statement_export",
    ],
)
def test_results_are_unchanged_when_groups_are_split(
    spark, awkward, name, monkeypatch, configure
):
    configure({"spark.sql.shuffle.partitions": "4"})
    monkeypatch.setattr("airtime.operators.sequences.DRAW_RATE", 1.0)
    actual = records(discover_jobs()[name](spark, awkward))
    assert_same_rows(actual, query(awkward, load_sql_definition(name)))
