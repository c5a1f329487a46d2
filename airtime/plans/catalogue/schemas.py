"""Describe source table schemas and write the schema files used by lake loads."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airtime.operators.cleaning import FILL_VALUE_METADATA_KEY
from airtime.session import resolve_output_dir
from airtime.sources.schema_files import describe_schema, write_schema_file
from airtime.sources.tables import RawTables

LAKE_SOURCES = ("encodings", "detections", "web_sessions")


def schema_catalog(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    tables: Sequence[str] = LAKE_SOURCES,
) -> DataFrame:
    """List the stored columns of `tables` and write one schema file per table.

    The output directory can be passed to the lake loads as `schema_folder`.
    """
    output_dir = resolve_output_dir(spark, target, "schemas")
    catalog_rows = []
    for table in tables:
        columns = describe_schema(RawTables(spark, source).stored_schema(table))
        write_schema_file(spark, f"{output_dir}/{table}.json", columns)
        catalog_rows += [
            {
                "table_name": table,
                "column_name": column["name"],
                "column_no": position,
                "warehouse_type": column["warehouse_type"],
                "column_mode": column["mode"],
                "null_fill_value": column[FILL_VALUE_METADATA_KEY],
            }
            for position, column in enumerate(columns, start=1)
        ]
    catalog = spark.createDataFrame(pa.Table.from_pylist(catalog_rows))
    return catalog.withColumn("column_no", catalog["column_no"].cast("int"))
