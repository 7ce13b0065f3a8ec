"""Store JSON records with one column per field, evolving the schema as producers add fields.

Columns use the variant type because a field may be a string in one record and a number in another. Each column is named
after its JSON key. Keys that would collide with another column or be misparsed by Spark are encoded as ``hex_``
followed by their UTF-8 bytes in hexadecimal.
"""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from wattloom.sources.dataset import Dataset, Resolution

# Beyond this limit, keys are likely data rather than field names. They share an overflow map to bound the column count.
MAX_FIELDS = 2000
OVERFLOW_COLUMN = "_more_fields"

_ENTRIES_SCHEMA = "array<struct<field_name: string, value: variant>>"

_PLAIN_KEY = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_SPELLED_KEY = re.compile("hex_((?:[0-9a-f]{2})*)", re.IGNORECASE)

# The columns that a dataset or Spark may add.
_RESERVED_COLUMNS = {
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "_hour",
    "_size",
    "_metadata",
    OVERFLOW_COLUMN,
}


def append_variant_fields(
    df: DataFrame,
    path: str,
    time_column: str,
    resolution: Resolution,
    max_fields: int = MAX_FIELDS,
) -> None:
    """Append rows to the dataset at ``path``, flattening the variant ``record`` into one column per field.

    A batch only needs to know its own fields. New ones are added to the metadata without rewriting existing files.
    Once the dataset has ``max_fields`` field columns, the rest go into the ``OVERFLOW_COLUMN`` map, with the least
    frequent fields overflowing first.
    """
    passthrough_columns = df.drop("record").columns
    existing = Dataset.open(df.sparkSession, path)
    schema = existing.schema if existing else StructType()
    df = df.withColumn("record", F.col("record").try_cast("map<string, variant>"))
    keys, has_overflow = _select_column_keys(
        df, list(map(_decode_field_key, _get_variant_columns(schema))), max_fields
    )

    fields = [
        F.col("record")[key].alias(name)
        for key, name in zip(
            keys, _resolve_column_names(keys, passthrough_columns, schema.names)
        )
    ]
    if has_overflow:
        fields.append(
            F.map_filter("record", lambda key, _: ~key.isin(keys)).alias(
                OVERFLOW_COLUMN
            )
        )
    flattened_df = df.select(*passthrough_columns, *fields)
    Dataset(path, flattened_df.schema, time_column, resolution).append(flattened_df)


def _select_column_keys(
    df: DataFrame, existing_keys: list[str], max_fields: int
) -> tuple[list[str], bool]:
    """Return the sorted keys in this batch that map to existing or new columns, and whether any keys overflow."""
    counts_df = (
        df.select(F.explode(F.map_keys("record")).alias("key")).groupBy("key").count()
    )
    ranked_df = counts_df.withColumn(
        "is_new", ~F.col("key").isin(existing_keys)
    ).orderBy("is_new", F.desc("count"), "key")
    candidates = ranked_df.take(max(max_fields, len(existing_keys)) + 1)
    n_columns = sum(not row.is_new for row in candidates) + max(
        max_fields - len(existing_keys), 0
    )
    return (
        sorted(row.key for row in candidates[:n_columns]),
        len(candidates) > n_columns,
    )


def _resolve_column_names(
    keys: Sequence[str],
    passthrough_columns: Collection[str],
    existing_columns: Collection[str],
) -> list[str]:
    """Map keys to column names. If keys differ only in case, the first one stored keeps its name across batches."""
    canonical_names = {name.lower(): name for name in existing_columns} | dict.fromkeys(
        {*_RESERVED_COLUMNS, *map(str.lower, passthrough_columns)}
    )

    def resolve_name(key: str) -> str:
        is_plain = _PLAIN_KEY.fullmatch(key) and not _SPELLED_KEY.fullmatch(key)
        return (
            key
            if is_plain and canonical_names.setdefault(key.lower(), key) == key
            else f"hex_{key.encode().hex()}"
        )

    return list(map(resolve_name, keys))


def _get_variant_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == VariantType()]


def _decode_field_key(name: str) -> str:
    hex_match = _SPELLED_KEY.fullmatch(name)
    return bytes.fromhex(hex_match[1]).decode() if hex_match else name


def unpivot_fields(df: DataFrame) -> DataFrame:
    """Return one row per non-null field, with its key as ``field_name``, its ``value`` and the passthrough columns."""
    names = _get_variant_columns(df.schema)
    fields = F.array(
        *(
            F.struct(
                F.lit(_decode_field_key(name)).alias("key"), F.col(name).alias("value")
            )
            for name in names
        )
    )
    entries = fields.cast(_ENTRIES_SCHEMA)
    if OVERFLOW_COLUMN in df.columns:
        entries = F.concat(
            entries,
            F.coalesce(F.map_entries(OVERFLOW_COLUMN).cast(_ENTRIES_SCHEMA), F.array()),
        )
    unpivoted_df = df.select(
        *df.drop(*names, OVERFLOW_COLUMN).columns, F.inline(entries)
    )
    return unpivoted_df.filter("value is not null and not is_variant_null(value)")
