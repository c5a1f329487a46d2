"""Tests for lake tables: file layout, partial overwrites, failure handling and reads."""

import csv
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airtime.sources import keyed
from airtime.sources.catalog import (
    refresh_external_table,
    register_external_table,
    run_sql,
    write_csv,
)
from airtime.sources.journal import Journal
from airtime.sources.keyed import UpsertTable, AggregatingTable
from airtime.sources.lake import Replica, LakeTable, publish
from airtime.sources.tables import RawTables
from tests.build import make_arrow_table, make_df
from tests.compare import count_rows_written, values


def list_data_files(directory: str, pattern: str = "**") -> set[Path]:
    return set(Path(directory).glob(f"{pattern}/*.parquet"))


def test_files_are_sorted_and_respect_max_rows_per_file(spark, target):
    df = spark.range(25).select((24 - F.col("id")).alias("n"), F.lit(1).alias("p"))
    LakeTable(spark, target, ["p"], sort_by=["n"], max_rows_per_file=10).replace(df)
    contents = sorted(
        pq.read_table(path)["n"].to_pylist() for path in list_data_files(target)
    )
    assert contents == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_partition_values_preserve_type_and_nulls(spark, target):
    rows = [(None, 2), (Decimal("2024.10"), 1)]
    table = LakeTable(spark, target, ["month"])
    table.append(make_df("month decimal(6,2), n int", *rows))
    assert values(table.read()) == rows
    assert values(table.read([(None,)]), "n") == [2]
    assert values(table.read([]), "n") == []


def test_empty_table_is_readable(spark, target):
    table = LakeTable(spark, target, ["p"])
    table.replace_periods(make_df("p int, n int"))
    assert (
        table.exists() and table.read().columns == ["p", "n"] and table.read().isEmpty()
    )


def test_replace_periods_drops_stale_partitions_and_preserves_others(spark, target):
    table = LakeTable(spark, target, ["month", "day"])
    schema = "month string, day int, n int"
    table.replace(
        make_df(schema, ("a", 1, 0), ("a", 2, 0), ("b/c:%", 1, 0), ("d", 1, 0))
    )
    untouched_files = list_data_files(target, "month=d/*")
    for _ in range(2):
        table.replace_periods(make_df(schema, ("a", 1, 1)), [("b/c:%",)], depth=1)
    assert values(table.read()) == [("a", 1, 1), ("d", 1, 0)]
    assert list_data_files(target, "month=d/*") == untouched_files


def test_replace_keys_removes_key_from_old_partition(spark, target):
    table = LakeTable(spark, target, ["p"])
    table.replace_keys(make_df("k int, p int", (1, 1), (2, 2)), "k")
    assert table.replace_keys(make_df("k int, p int", (1, 3)), "k") == {("1",), ("3",)}
    assert values(table.read()) == [(1, 3), (2, 2)]


def test_append_rejects_schema_mismatch(spark, target):
    table = LakeTable(spark, target, ["p"])
    table.append(make_df("p int, n int", (1, 1)))
    with pytest.raises(ValueError, match="do not fit"):
        table.append(make_df("p int, n string", (1, "1")))


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    df = make_df("n int", (1,))
    with pytest.raises(ValueError, match="notes.txt"):
        LakeTable(spark, str(tmp_path)).replace(df)
    with pytest.raises(ValueError, match="notes.txt"):
        write_csv(df, str(tmp_path))
    assert notes_path.exists()


def test_publish_tolerates_only_optional_replica_failures(spark, tmp_path):
    (tmp_path / "file").write_text("")
    unwritable_path = str(tmp_path / "file" / "copy")
    slim_path = str(tmp_path / "slim")
    table = LakeTable(spark, str(tmp_path / "main"), ["p"])
    df = make_df("p int, n int, geo_city string", (1, 2, "Elm"))

    failures = publish(
        table,
        df,
        [
            Replica(unwritable_path, optional=True),
            Replica(slim_path, omit_prefix="geo_"),
        ],
    )
    assert list(failures) == [unwritable_path]
    assert values(table.read()) == [(1, 2, "Elm")]
    assert values(LakeTable(spark, slim_path).read()) == [(1, 2)]
    with pytest.raises(Exception, match="not a directory|Mkdirs failed"):
        publish(table, df, [Replica(unwritable_path)])


def test_replica_preserves_file_layout_and_row_order(spark, target, configure):
    configure({"spark.sql.files.minPartitionNum": "1"})
    table = LakeTable(spark, target, ["p"], sort_by=["geo_n"], max_rows_per_file=10)
    df = spark.range(70).selectExpr("id AS n", "-id AS geo_n", "id % 2 AS p")
    publish(table, df, [Replica(f"{target}_copy", omit_prefix="geo_")])
    primary_files, replica_files = (
        sorted(
            (path.parent.name, pq.read_table(path)["n"].to_pylist()) for path in paths
        )
        for paths in (list_data_files(target), list_data_files(f"{target}_copy"))
    )
    assert replica_files == primary_files and len(replica_files) == 8
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_upsert_table_operations_are_idempotent(spark, target):
    table = UpsertTable(spark, target, ["k"])
    schema = "k int, v string"
    table.replace_by_key(
        make_df(schema, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None))
    )
    for _ in range(2):
        table.replace_by_key(
            make_df(schema, (1, "e")), scope=make_df("k int", (1,), (2,))
        )
        table.insert_new(make_df(schema, (3, "ignored"), (5, "f")))
        table.delete_where(F.col("v").isNull())
    assert values(table.read()) == [(1, "e"), (3, "d"), (5, "f")]


def test_upsert_table_writes_only_changed_rows(spark, target):
    table = UpsertTable(spark, target, ["id"])
    table.replace(spark.range(100_000).withColumn("v", F.lit(0)))
    updates_df = spark.range(7, 100_000, 10_000).withColumn("v", F.lit(1))
    assert count_rows_written(target, lambda: table.upsert(updates_df)) == 10
    assert (
        count_rows_written(target, lambda: table.update_from(updates_df, {"v": "v"}))
        == 10
    )
    assert count_rows_written(target, lambda: table.delete_where(F.col("id") == 7)) == 1
    assert values(table.read().groupBy("v").count()) == [(0, 99_990), (1, 9)]
    with pytest.raises(ValueError, match="do not fit"):
        table.replace_by_key(make_df("id long, v string", (1, "1")))


@pytest.mark.parametrize(
    "limits", [{"MOST_CHANGES": 1}, {"FOLD_BYTES": 0}], ids=["one", "base"]
)
def test_compaction_preserves_rows(spark, target, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(keyed, name, value)
    table = UpsertTable(spark, f"{target}/keyed", ["k"])
    schema = "k int, v string"
    table.replace(make_df(schema, (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    table.replace_by_key(
        make_df(schema, (1, "e"), (None, "f")), scope=make_df("k int", (1,), (2,))
    )
    table.replace_by_key(make_df(schema, (1, "g"), (1, "h")))
    assert values(table.read(), "v") == list("cdfgh")
    assert len(list(Path(target).glob("keyed/changes/change_no=*"))) <= 1
    table.delete_where(F.col("k").isNull())
    assert values(spark.read.parquet(f"{target}/keyed/base"), "v") == list("cgh")

    def aggregate_max(df):
        return df.groupBy("k", "p").agg(F.max("v").alias("v"))

    aggregating_table = AggregatingTable(
        spark, f"{target}/merged", ["k", "p"], aggregate_max, ["p"]
    )
    for rows in ([(1, 1, 5), (2, 2, 5)], [(1, 1, 7), (3, 3, 1)], [(1, 1, 6)]):
        aggregating_table.merge(make_df("k int, p int, v int", *rows))
    assert values(aggregating_table.read()) == [(1, 1, 7), (2, 2, 5), (3, 3, 1)]


@pytest.mark.parametrize("partition_by", [[], ["p"]])
def test_failed_or_rejected_replace_leaves_table_unchanged(spark, target, partition_by):
    def fail_validation(df):
        raise ValueError(f"refused {df.count()} rows")

    table = LakeTable(spark, target, partition_by)
    table.replace(make_df("p int, n int", (1, 1), (2, 2)))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("n", F.raise_error("lost").cast("int")))
    with pytest.raises(ValueError, match="refused 1 rows"):
        table.replace(make_df("p int, n int", (3, 3)), fail_validation)
    assert values(table.read()) == [(1, 1), (2, 2)]
    assert values(
        table.replace(table.read().filter("p = 2").selectExpr("*", "0 m"))
    ) == [(2, 2, 0)]
    assert list(Path(target).parent.iterdir()) == [Path(target)]


def test_failed_partition_overwrite_leaves_table_readable(spark, target):
    table = LakeTable(spark, target, ["p"])
    table.replace(make_df("p int, n int", (1, 1), (2, 2)))
    failing_expr = F.when(F.col("p") == 1, 0).otherwise(F.raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.replace_periods(
            table.read().withColumn("n", failing_expr), clustered=True
        )
    assert values(table.read()) == [(1, 1), (2, 2)]


def test_external_table_discovers_new_partitions_after_refresh(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path / "a folder"), ["p"])
    table.append(make_df("n int, p int", (1, 1)))
    register_external_table("numbers", table)
    table.append(make_df("n int, p int", (2, 2)))
    query = "SELECT n FROM numbers WHERE p = :p"
    assert values(run_sql(spark, query, {"p": 2}), "n") == []
    refresh_external_table("numbers", table)
    assert values(run_sql(spark, query, {"p": 2}), "n") == [2]


def test_run_sql_accepts_views_and_propagates_errors(spark):
    views = {"numbers": make_df("n int", (1,), (2,))}
    filtered_df = run_sql(
        spark, "SELECT n FROM {numbers} WHERE n > :n", {"n": 1}, views
    )
    assert values(filtered_df, "n") == [2]
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT missing FROM {numbers}", views=views)


def test_csv_output_round_trips_through_standard_reader(spark, target):
    write_csv(make_df("name string, n int", (' a "b",\nc ', 1)), target)
    (path,) = Path(target).glob("*.csv")
    with path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [["name", "n"], [' a "b",\nc ', "1"]]


def test_journal_ignores_truncated_entry(spark, target):
    journal = Journal(spark, target)
    journal.add({"step": 1})
    (Path(target) / "00000001.json").write_text('{"st')
    assert journal.last() == {"step": 1}
    journal.add({"step": 2})
    assert values(journal.read("step int"), "step") == [1, 2]


def test_missing_table_or_column_raises(spark, tmp_path):
    pq.write_table(
        make_arrow_table("channel_id bigint", [(1,)]), tmp_path / "channels.parquet"
    )
    tables = RawTables(spark, str(tmp_path), verify=True)
    with pytest.raises(ValueError, match="lacks the columns .*callsign"):
        tables["channels"]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        tables["geos"]
