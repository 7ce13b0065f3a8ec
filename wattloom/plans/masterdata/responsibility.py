"""Balance responsibility: which actor is responsible for an asset's production in each period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.numbers import total
from wattloom.functions.times import timestamp_ntz_lit, month_start
from wattloom.operators.joins import join_skewed
from wattloom.operators.sequences import add_position_and_prior_max
from wattloom.plans.production.series import select_plant_output
from wattloom.sources.tables import read_table
from wattloom.workspace import materialize

# Sentinel end date that the register uses for open-ended periods.
OPEN_END_DATE = date(2099, 12, 31)

PLANT_MONTH_KEYS = ["gsrn", "month_start"]


def find_period_conflicts(periods: DataFrame) -> DataFrame:
    """Return periods that start before ('overlap') or after ('gap') the latest end of the asset's earlier periods."""
    period_end = F.coalesce("valid_til", timestamp_ntz_lit(OPEN_END_DATE)).alias(
        "valid_til"
    )
    ranges = periods.select(F.col("pra_c106").alias("stmp_id"), "valid_fra", period_end)
    ranges = ranges.filter("stmp_id is not null and valid_fra < valid_til").distinct()
    start_day = F.col("valid_fra").cast("date")
    return (
        add_position_and_prior_max(
            ranges,
            ["stmp_id"],
            ["valid_fra", "valid_til"],
            start_day,
            F.col("valid_til"),
        )
        .filter("valid_fra != highest_before")
        .selectExpr(
            *ranges.columns,
            "highest_before as covered_until",
            "if(valid_fra < highest_before, 'overlap', 'gap') as conflict_type",
        )
    )


def build_plant_periods(assets: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the responsibility periods of each ``gsrn``.

    Where periods overlap, the highest ``claim`` takes priority: latest start first, then lowest actor ID.
    """
    actor_periods = periods.filter("ba_c14 is not null").selectExpr(
        "pra_c106 as stmp_id", "ba_c14", "valid_fra", "valid_til"
    )
    plants = assets.selectExpr("pra_gsrn as gsrn", "stmp_id").distinct()
    claim_expr = "struct(valid_fra, ~ba_c14 as precedence, ba_c14 as actor_id) as claim"
    return join_skewed(actor_periods.distinct(), plants, ["stmp_id"]).selectExpr(
        "gsrn", "valid_fra", "valid_til", claim_expr
    )


def attribute_production(plant_output: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum plant output by month and by the actor responsible at each reading's timestamp.

    Takes the results of ``select_plant_output`` and ``build_plant_periods``. Responsibility rarely changes, so readings
    are pre-aggregated by plant and month, and a month is attributed directly if its top-priority period covers all its
    readings. Only the remaining months are joined per timestamp, and only to the periods that could take priority.
    """
    plant_output = plant_output.withColumn(
        "month_start", month_start(F.col("hour_utc"))
    )
    monthly_spans = _aggregate_reading_spans(plant_output, PLANT_MONTH_KEYS)
    candidates = _join_overlapping_periods(periods, monthly_spans, ["gsrn"])
    monthly_claims = materialize(
        _add_top_priority_claims(monthly_spans, candidates, PLANT_MONTH_KEYS)
    )
    is_resolved = F.col("strongest").eqNullSafe(F.col("covering"))

    unresolved_months = monthly_claims.filter(~is_resolved)
    eligible_periods = _join_overlapping_periods(
        periods, unresolved_months, ["gsrn"]
    ).filter("covering is null or claim >= covering")
    plant_time_keys = [*PLANT_MONTH_KEYS, "hour_utc"]
    timestamp_spans = _aggregate_reading_spans(
        join_skewed(
            plant_output,
            unresolved_months.select(*PLANT_MONTH_KEYS),
            PLANT_MONTH_KEYS,
            "left_semi",
        ),
        plant_time_keys,
    )
    candidates = _join_overlapping_periods(
        eligible_periods.select("month_start", *periods.columns),
        timestamp_spans,
        PLANT_MONTH_KEYS,
    )
    timestamp_claims = _add_top_priority_claims(
        timestamp_spans, candidates, plant_time_keys
    ).drop("hour_utc")

    attributed = monthly_claims.filter(is_resolved).unionByName(timestamp_claims)
    return attributed.groupBy(
        "month_start", F.col("strongest.actor_id").alias("actor_id")
    ).agg(
        F.count_distinct("gsrn").alias("n_plants"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("kwh").alias("kwh"),
    )


def _aggregate_reading_spans(plant_output: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate readings by ``keys`` into a count, a total and the first and last timestamp."""
    totals = F.count("*").alias("n_readings"), total("kwh").alias("kwh")
    time_bounds = F.min("hour_utc").alias("first_time"), F.max("hour_utc").alias(
        "last_time"
    )
    return materialize(plant_output.groupBy(*keys).agg(*totals, *time_bounds))


def _join_overlapping_periods(
    periods: DataFrame, spans: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each period to the reading spans that it overlaps."""
    overlaps = F.expr("(valid_fra > last_time or valid_til <= first_time) is not true")
    return join_skewed(periods, spans, keys, condition=overlaps)


def _add_top_priority_claims(
    spans: DataFrame, candidates: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the top-priority claims that overlap each span (``strongest``) and that fully cover it (``covering``)."""
    covers_span = F.expr(
        "(valid_fra > first_time or valid_til <= last_time) is not true"
    )
    claim_aggs = F.max("claim").alias("strongest"), F.max(
        F.when(covers_span, F.col("claim"))
    ).alias("covering")
    return spans.join(candidates.groupBy(*keys).agg(*claim_aggs), keys, "left")


def asset_period_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps in each asset's periods of balance responsibility."""
    return find_period_conflicts(read_table(spark, data_dir, "asset_periods"))


def production_by_balance_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every plant reading exactly once to the actor that was balance-responsible at its timestamp."""
    periods = build_plant_periods(
        read_table(spark, data_dir, "assets"),
        read_table(spark, data_dir, "asset_periods"),
    )
    return attribute_production(
        select_plant_output(read_table(spark, data_dir, "meter_readings")), periods
    )
