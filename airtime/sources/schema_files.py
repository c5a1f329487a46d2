"""Read and write schema files: lists of columns with a `name`, `type` and optional fill value.

Files are JSON or, if PyYAML is installed, YAML. A file may contain several named schemas; use
`<path>#<name>` to select one.
"""

import json
import re
from collections.abc import Mapping, Sequence
from importlib import import_module, resources

from pyspark.errors import ParseException
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    FractionalType,
    IntegralType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from airtime.operators.cleaning import FILL_VALUE_METADATA_KEY
from airtime.sources import files

# pandas and Arrow type names that schema files may use instead of Spark's.
_TYPE_ALIASES = {
    r"int64": "bigint",
    r"int32": "int",
    r"float64": "double",
    r"bool": "boolean",
    r"object|category": "string",
    r"(datetime64|timestamp)\[.*\]": "timestamp",
}

# The warehouse type and fill value for each Spark type family. All other types map to STRING.
_WAREHOUSE_TYPES = (
    (IntegralType, "INT64", "0"),
    (FractionalType, "FLOAT64", "0.0"),
    (BooleanType, "BOOL", "False"),
    (TimestampType | TimestampNTZType, "TIMESTAMP", "1970-01-01T00:00:00"),
)

# A creative without an end date is detected indefinitely, so fill with a far-future timestamp.
_TIMESTAMP_FILL_VALUES = {"detection_end_date": "2079-01-01 05:00:00+00:00"}


def parse_schema(columns: Sequence[Mapping]) -> StructType:
    """Build a schema from column definitions. Raises ValueError for an unknown type."""
    ddl = ", ".join(
        f"`{column['name']}` {_resolve_spark_type(column['type'])}"
        for column in columns
    )
    try:
        schema = StructType.fromDDL(ddl)
    except ParseException as error:
        raise ValueError(
            f"the schema declares an unknown type: {error.getMessage()}"
        ) from None
    for field, column in zip(schema, columns):
        if column.get(FILL_VALUE_METADATA_KEY) is not None and isinstance(
            field.dataType, AtomicType
        ):
            field.metadata = {
                FILL_VALUE_METADATA_KEY: str(column[FILL_VALUE_METADATA_KEY])
            }
    return schema


def load_bundled_schema(name: str) -> StructType:
    """Load a schema that ships with this package."""
    file = resources.files(__package__) / "schemas" / f"{name}.json"
    return parse_schema(json.loads(file.read_text()))


def read_schema_file(spark: SparkSession, location: str) -> StructType:
    """Read the schema at `location`, which is a path or `<path>#<name>`."""
    path, _, name = location.partition("#")
    load = (
        import_module("yaml").safe_load
        if path.endswith((".yaml", ".yml"))
        else json.loads
    )
    definitions = load(files.read_text(spark, path))
    return parse_schema(definitions[name] if name else definitions)


def write_schema_file(
    spark: SparkSession, path: str, columns: Sequence[Mapping]
) -> None:
    """Write the result of `describe_schema` as a schema file, one column per line."""
    lines = ",\n".join(f"  {json.dumps(column)}" for column in columns)
    files.write_text(spark, path, f"[\n{lines}\n]\n")


def describe_schema(schema: StructType) -> list[dict[str, str]]:
    """List each top-level column with its Spark type, warehouse type, mode and fill value."""
    columns = []
    for field in schema:
        matches = (
            entry[1:]
            for entry in _WAREHOUSE_TYPES
            if isinstance(field.dataType, entry[0])
        )
        warehouse_type, fill_value = next(matches, ("STRING", ""))
        if warehouse_type == "TIMESTAMP":
            fill_value = _TIMESTAMP_FILL_VALUES.get(field.name, fill_value)
        columns.append(
            {
                "name": field.name,
                "type": field.dataType.simpleString(),
                "warehouse_type": warehouse_type,
                "mode": "NULLABLE",
                FILL_VALUE_METADATA_KEY: fill_value,
            }
        )
    return columns


def _resolve_spark_type(name: str) -> str:
    matches = (
        spark_type
        for pattern, spark_type in _TYPE_ALIASES.items()
        if re.fullmatch(pattern, name.lower())
    )
    return next(matches, name)
