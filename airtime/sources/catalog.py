"""External table registration, parameterized SQL queries and CSV export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from airtime.sources import files
from airtime.sources.lake import LakeTable


def register_external_table(name: str, table: LakeTable) -> None:
    """Register an existing lake table as the external table `name` without copying its data."""
    spark = table.spark
    schema_ddl = table.read().schema.toDDL()
    partition_cols = ", ".join(f"`{column}`" for column in table.partition_by)
    partition_clause = f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet {partition_clause} LOCATION :path",
        args={"name": name, "path": files.qualify_path(spark, table.path)},
    )
    refresh_external_table(name, table)


def refresh_external_table(name: str, table: LakeTable) -> None:
    """Refresh the table metadata to pick up partitions and files added since registration."""
    if table.partition_by:
        table.spark.catalog.recoverPartitions(name)
    table.spark.catalog.refreshTable(name)


def run_sql(
    spark: SparkSession,
    query: str,
    parameters: Mapping[str, object] | None = None,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a SQL query, binding `:name` to `parameters` and `{name}` to `views`.

    A failed query raises an exception rather than returning an empty result.
    """
    return spark.sql(query, args=dict(parameters or {}), **(views or {}))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files that have a header row and standard quoting."""
    files.validate_overwrite_target(df.sparkSession, path, ".csv")
    writer = df.write.mode("overwrite").options(header=True, escape='"', timeZone="UTC")
    writer.options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
        path
    )
