"""CSV exports for spreadsheets: UTF-8 with a header, semicolon delimiters and decimal commas."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wattloom.functions.numbers import format_decimal_comma, parse_decimal_comma
from wattloom.operators.aggregates import compute_control_totals
from wattloom.session import CODEGEN_SETTINGS, temporary_settings
from wattloom.workspace import checkpoint

_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spreadsheets are limited to just over a million rows. Capping the file size also allows parallel reads.
ROWS_PER_FILE = 1_000_000

# Higher compression levels take several times as long for little gain on numeric data.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def format_csv_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Format all columns except those in ``keep`` as strings for CSV export."""
    formatted_columns = {
        name: (
            format_decimal_comma(F.col(name))
            if data_type == "double"
            else F.col(name).cast("string")
        )
        for name, data_type in df.dtypes
        if data_type != "string" and name not in keep
    }
    return df.withColumns(formatted_columns)


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite the export at ``path``. Each task writes its own files; reading them by name preserves row order."""
    options = {**_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {})}
    with temporary_settings(df.sparkSession, CODEGEN_SETTINGS):
        format_csv_columns(df).write.options(
            **options, maxRecordsPerFile=ROWS_PER_FILE
        ).csv(path, mode="overwrite")


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` at full precision, distinguishing nulls from empty strings."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    # Without an explicit nullValue, the reader would convert quoted empty strings to null.
    df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0", mode="FAILFAST"
    ).csv(path, string_schema)

    def parse_column(field: StructField):
        raw_value = F.col(field.name)
        value = (
            parse_decimal_comma(raw_value)
            if field.dataType == DoubleType()
            else raw_value.cast(field.dataType)
        )
        return value.alias(field.name)

    return df.select(*map(parse_column, schema))


def publish_report(
    report_df: DataFrame,
    output_dir: str,
    totals: Sequence[str] = (),
    totals_by: Sequence[str] = (),
    gzip: bool = False,
) -> None:
    """Export a report to ``<output_dir>/csv`` and control totals for ``totals`` to ``<output_dir>/totals``."""
    write_csv(report_df, f"{output_dir}/csv", gzip)
    if totals:
        write_csv(
            compute_control_totals(report_df, totals, totals_by), f"{output_dir}/totals"
        )


def publish_summary(
    summary_df: DataFrame, output_dir: str, totals: Sequence[str] = ()
) -> DataFrame:
    """Checkpoint, publish and return a small report, so that its much larger input is scanned only once."""
    summary_df = checkpoint(summary_df)
    publish_report(summary_df, output_dir, totals)
    return summary_df
