"""Schema evolution: find the narrowest schema that can read files written with either of two schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

# Lossless type promotions that Spark supports when reading Parquet and JSON.
_TYPE_PROMOTIONS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
    "date": ("timestamp_ntz",),
}


def merge_schemas(
    existing: StructType, incoming: StructType, prefix: str = ""
) -> StructType:
    """Merge two schemas recursively, appending new fields, widening types and making every field nullable.

    Field names are matched case-insensitively, as in Spark. Raises ``TypeError`` if neither of a field's types can be
    widened to the other.
    """
    fields: dict[str, StructField] = {}
    for field in (*existing, *incoming):
        current = fields.get(field.name.lower(), field)
        data_type = _merge_types(
            current.dataType, field.dataType, prefix + current.name
        )
        fields[field.name.lower()] = StructField(current.name, data_type)
    return StructType(list(fields.values()))


def _merge_types(existing: DataType, incoming: DataType, name: str) -> DataType:
    match existing, incoming:
        case StructType(), StructType():
            return merge_schemas(existing, incoming, f"{name}.")
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_types(existing.elementType, incoming.elementType, name)
            )
        case MapType(), MapType() if existing.keyType == incoming.keyType:
            return MapType(
                existing.keyType,
                _merge_types(existing.valueType, incoming.valueType, name),
            )
    for narrow, wide in ((existing, incoming), (incoming, existing)):
        if narrow == wide or wide.simpleString() in _TYPE_PROMOTIONS.get(
            narrow.simpleString(), ()
        ):
            return wide
    raise TypeError(
        f"the column {name} is stored as {existing.simpleString()} and cannot take {incoming.simpleString()}"
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``, filling missing columns with null. ``schema`` must be wide enough for ``df``."""
    if set(schema.names) <= set(df.columns):
        selected = df.select(*schema.names)
        if selected.schema.simpleString() == schema.simpleString():
            return selected
    empty_df = df.sparkSession.createDataFrame([], schema).limit(0)
    return empty_df.unionByName(df, allowMissingColumns=True).select(*schema.names)
