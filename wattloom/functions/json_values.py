"""Strict parsing, typed field extraction and canonicalization for JSON from external sources."""

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.evaluation import once

# The parser's default limits reject valid JSON with long strings or numbers. Spark parses nested values recursively,
# so the nesting depth must stay capped to avoid a stack overflow in the task.
MAX_NESTING = 2000
PARSER_LIMITS = {
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_NESTING + 1),
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **PARSER_LIMITS,
}


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct of ``fields_ddl``. Return null unless the text is exactly one valid object."""
    parsed = _parse_strict(
        text,
        f"struct<{fields_ddl}, _seal: long>",
        '{"_seal":%d}',
        lambda sentinel: sentinel["_seal"],
    )
    return once(parsed, lambda record: record.dropFields("_seal"))


def parse_array(text: Column) -> Column:
    """Parse a JSON array into an array of variants. Return null unless the text is exactly one valid array.

    Each element is a separate variant, so the array may be of any size. See also ``allow_duplicate_json_keys``.
    """
    return _parse_strict(
        text,
        "array<variant>",
        "[%d]",
        lambda sentinel: F.get(sentinel, 0).try_cast("long"),
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow variants to be parsed from objects with duplicate keys, which are valid JSON. The last value is kept.

    Spark reads this setting at execution time, so it is left set for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_strict(
    text: Column,
    data_type: str,
    sentinel_format: str,
    extract_hash: Callable[[Column], Column],
) -> Column:
    """Parse JSON text as ``data_type``, returning null if it is invalid or has trailing content.

    Spark ignores anything after a complete value, so the text is parsed as the first element of a two-element array.
    The second is a sentinel holding a hash of the text, which input that closes the outer array itself cannot forge.
    """
    text_hash = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.format_string(f",{sentinel_format}]", text_hash)
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (extract_hash(F.get(parsed, 1)) == text_hash),
            F.get(parsed, 0),
        )

    return once(
        F.from_json(wrapped_json, f"array<{data_type}>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def field(record: Column, name: str) -> Column:
    """Extract a field from a variant record. A missing field yields SQL null, and an explicit null yields JSON null."""
    return F.try_variant_get(record, f"$['{name}']", "variant")


def extract_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other JSON type, including numeric strings."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def to_canonical_json(record: Column) -> Column:
    """Serialize a record to canonical JSON, independent of key order, whitespace, escapes and number notation.

    Serializing a variant normalizes all of these, except that a number received with an exponent is written as a
    double ('100.0', '1.0E-4'). In the few records affected, those numbers are rewritten as plain decimals.
    """
    token_pattern = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.]*+(?:E-?\d+)?|[^"\d-]++'

    def normalize_token(token: Column) -> Column:
        plain_decimal = F.call_function(
            "format_number", token.try_cast("double") + 0.0, F.lit("0." + "#" * 340)
        )
        return F.when(
            token.rlike(r"\A-?\d+\.(?:0|\d+E-?\d+)\z"), plain_decimal
        ).otherwise(token)

    def normalize_numbers(text: Column) -> Column:
        normalized = F.array_join(
            F.transform(
                F.regexp_extract_all(text, F.lit(token_pattern), 0), normalize_token
            ),
            "",
        )
        return F.when(text.rlike(r"\d(?:\.0|E-?\d+)[,}\]]"), normalized).otherwise(text)

    return once(F.to_json(record), normalize_numbers)
