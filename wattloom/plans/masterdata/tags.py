"""Telemetry tag master data, delivered as a full daily snapshot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.operators.cleaning import conform_columns
from wattloom.operators.joins import join_skewed
from wattloom.sources.tables import read_table
from wattloom.workspace import materialize

# Maps the control system's column names to descriptive names.
TAG_COLUMNS = {
    "b1t": "station",
    "b2t": "component_type",
    "b3t": "process_area",
    "b4t": "component",
    "b5t": "signal_name",
    "tw123t": "description",
    "infopunkt": "tag",
    "kbereicht": "area",
    "twakst": "tag_name",
    "twdimt": "unit",
}


def rename_tag_columns(snapshots: DataFrame) -> DataFrame:
    """Rename the ``TAG_COLUMNS`` and put them first, adding missing ones as nulls. Other columns pass through."""
    renamed = conform_columns(snapshots, rename=TAG_COLUMNS)
    known_columns = list(TAG_COLUMNS.values())
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in known_columns
        if name not in renamed.columns
    }
    return renamed.withColumns(missing_columns).select(
        *known_columns, *(name for name in renamed.columns if name not in known_columns)
    )


def read_current_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest tag master snapshot with descriptive column names."""
    snapshots = rename_tag_columns(read_table(spark, data_dir, "telemetry_tags"))
    return snapshots.filter(
        F.col("delivered_at") == snapshots.select(F.max("delivered_at")).scalar()
    )


def detect_tag_changes(snapshots: DataFrame) -> DataFrame:
    """Return the tags whose set of rows differs from the previous snapshot.

    Takes the result of ``rename_tag_columns``. Each row is on the new side of its own snapshot's comparison and on the
    old side of the next one. A row found on only one side is a change, so the sets are compared exactly without
    collecting them.
    """
    # This unpartitioned window only processes one row per snapshot.
    snapshot_window = Window.orderBy("delivered_at")
    comparisons = (
        snapshots.select("delivered_at")
        .distinct()
        .withColumn(
            "as_new",
            F.when(
                F.lag("delivered_at").over(snapshot_window).isNotNull(),
                F.col("delivered_at"),
            ),
        )
        .withColumn("as_old", F.lead("delivered_at").over(snapshot_window))
        .selectExpr(
            "delivered_at",
            "stack(2, as_new, true, as_old, false) as (compared_at, is_new)",
        )
        .filter("compared_at is not null")
    )
    row_presence = (
        join_skewed(
            snapshots.filter("tag is not null"),
            materialize(comparisons),
            ["delivered_at"],
        )
        .groupBy("compared_at", *snapshots.drop("delivered_at").columns)
        .agg(
            F.bool_or("is_new").alias("in_new"),
            F.bool_or(~F.col("is_new")).alias("in_old"),
        )
    )
    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(F.bool_or(F.col("in_new") != F.col("in_old")), "changed")
    )
    tags = row_presence.groupBy(F.col("compared_at").alias("delivered_at"), "tag").agg(
        change_type.alias("change_type")
    )
    return tags.filter("change_type is not null")


def tag_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags that were added, removed or changed between consecutive tag master snapshots."""
    return detect_tag_changes(
        rename_tag_columns(read_table(spark, data_dir, "telemetry_tags"))
    )
