"""Serialization of nested values for systems that only accept strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, MapType, StructType

from airtime.functions.text import or_empty


def stringify_leaves(value: Column, data_type: DataType) -> Column:
    """Cast every leaf of `value` to a string, preserving the nested structure.

    A null `value` stays null. Null leaves become empty strings, and a null nested struct is
    treated as a struct whose fields are all null.
    """
    return F.when(value.isNotNull(), _stringify_value(value, data_type))


def structs_to_json(structs: Column, element_type: StructType) -> Column:
    """Serialize a struct array as JSON objects joined by `, `; an empty string if null or empty."""

    def serialize_struct(item: Column) -> Column:
        fields = F.struct(*(item[name].alias(name) for name in element_type.names))
        return F.to_json(fields, {"ignoreNullFields": "false", "timeZone": "UTC"})

    return or_empty(F.array_join(F.transform(structs, serialize_struct), ", "))


def _stringify_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                _stringify_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _stringify_value(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: _stringify_value(item, data_type.valueType)
        )
    if isinstance(data_type, BooleanType):
        return F.when(value, "True").when(~value, "False").otherwise("")
    return or_empty(value)
