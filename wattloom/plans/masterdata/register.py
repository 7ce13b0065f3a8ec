"""Asset register of turbines, parks and plants: version history, hierarchy and capacity."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF
from wattloom.functions.numbers import total
from wattloom.functions.times import (
    PLAIN_SECONDS,
    date_array_lit,
    format_time,
    intersect_validity,
    is_valid_at,
    timestamp_ntz_lit,
    month_start,
    list_month_starts,
)
from wattloom.operators.hierarchy import resolve_roots, sum_descendants
from wattloom.operators.joins import join_skewed
from wattloom.operators.partitioning import key_hash
from wattloom.operators.selection import last_per_key
from wattloom.plans.production.series import select_plant_output
from wattloom.sources.snapshots import publish_snapshot
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_job_folder, materialize

# Asset categories for turbines and turbine groups, and the category that does not require its own metering series.
TURBINE_CATEGORIES = ("P", "H", "W", "M")
UNMETERED_CATEGORY = "M"

# Maps register column names to their published names.
PUBLISHED_COLUMN_NAMES = {
    "pra_gsrn": "gsrn",
    "pra_kort_navn": "turbine_short_name",
    "pra_navn": "turbine_name",
    "pra_kategori": "turbine_type",
    "parent_gsrn": "parent_gsrn",
    "pra_idrift": "in_service",
    "pra_afmeldt": "out_service",
    "pra_bbr_kommune": "bbr_municipal",
    "pra_plac_type": "placement",
    "pra_utm_x": "utm_x",
    "pra_utm_y": "utm_y",
    "pra_utm_precision": "utm_precision",
    "pra_inst_el_kw": "capacity_kw",
    "pra_model": "model",
    "pra_fabrikat": "manufacturer",
    "pra_rotor": "rotor_diameter",
    "pra_nav_hoejde": "navhub_height",
    "pra_fuldlast_saldo": "fullload_amount",
    "pra_fuldlast_kvote": "fullload_quota",
    "pra_fuldlast_tidspunkt": "fullload_datetime",
    "ba_kort_navn": "actor_short_name",
    "ba_fuldt_navn": "actor_name",
}


def turbine_master(
    assets: DataFrame, periods: DataFrame, actors: DataFrame
) -> DataFrame:
    """Join turbine versions, responsibility periods and actor versions into distinct rows with a validity interval."""

    def alias_validity_cols(prefix: str) -> list[str]:
        return [f"valid_fra as {prefix}_from", f"valid_til as {prefix}_until"]

    # Deduplicate periods and actors before joining to avoid fan-out.
    periods = periods.selectExpr(
        "pra_c106 as stmp_id",
        "ba_c14",
        "tso_c189 is not null as metered",
        *alias_validity_cols("period"),
    )
    actors = actors.selectExpr(
        "stmp_id as ba_c14",
        "ba_kort_navn",
        "ba_fuldt_navn",
        *alias_validity_cols("actor"),
    )
    responsibilities = join_skewed(
        periods.distinct(), actors.distinct(), ["ba_c14"], "left"
    )
    parents = assets.selectExpr("id as pra_tilh_anlaeg", "pra_gsrn as parent_gsrn")

    valid_from, valid_to = intersect_validity(
        [F.col("valid_fra"), F.col("period_from"), F.col("actor_from")],
        [F.col("valid_til"), F.col("period_until"), F.col("actor_until")],
    )
    turbines = assets.filter(F.col("pra_kategori").isin(*TURBINE_CATEGORIES))
    is_unmetered = F.col("pra_kategori") == UNMETERED_CATEGORY
    # An outer join could not split a skewed asset with many periods, so assets without periods are added separately.
    with_periods = join_skewed(turbines, responsibilities, ["stmp_id"]).filter(
        is_unmetered | F.col("metered")
    )
    without_periods = join_skewed(
        turbines.filter(is_unmetered),
        periods.select("stmp_id").distinct(),
        ["stmp_id"],
        "anti",
    )
    return (
        join_skewed(
            with_periods.unionByName(without_periods, allowMissingColumns=True),
            parents,
            ["pra_tilh_anlaeg"],
            "left",
        )
        .select(
            *PUBLISHED_COLUMN_NAMES,
            valid_to.alias("valid_to"),
            valid_from.alias("valid_from"),
        )
        .withColumns(
            {
                name: format_time(F.col(name), PLAIN_SECONDS)
                for name in ("valid_to", "valid_from")
            }
        )
        .withColumnsRenamed(PUBLISHED_COLUMN_NAMES)
        .distinct()
    )


def resolve_root_assets(assets: DataFrame) -> DataFrame:
    """Return each asset version's root installation, depth in the hierarchy and parent link status."""
    roots = resolve_roots(assets.selectExpr("id", "pra_tilh_anlaeg as parent"))
    roots_with_gsrn = join_skewed(
        roots,
        assets.selectExpr("id as root", "pra_gsrn as root_gsrn"),
        ["root"],
        "left",
    )
    return roots_with_gsrn.selectExpr(
        "id",
        "root as root_id",
        "root_gsrn",
        "int(depth) as depth",
        "status as link_status",
    )


def sum_descendant_capacity(assets: DataFrame, as_of: datetime) -> DataFrame:
    """For each parent asset version, count all descendants, then count and sum capacity of those valid at ``as_of``."""
    is_current = _is_valid_at(timestamp_ntz_lit(as_of))
    measures = {
        "n_descendants": F.lit(1).cast("long"),
        "n_current": is_current.cast("long"),
        "capacity_kw": F.coalesce(
            F.when(is_current, F.col("pra_inst_el_kw")), F.lit(0.0)
        ),
    }
    nodes = assets.withColumns({"parent": F.col("pra_tilh_anlaeg"), **measures})
    return sum_descendants(nodes, list(measures)).filter("n_descendants > 0")


def installed_capacity(assets: DataFrame, months: list[date]) -> DataFrame:
    """Count in-service turbines and sum their capacity per municipality, using the version valid at each month start."""
    versions = assets.withColumn(
        "month_start", F.explode(F.filter(date_array_lit(months), _is_valid_at))
    )
    in_service = F.col("pra_idrift").isNotNull() & is_valid_at(
        F.col("month_start"), F.col("pra_idrift"), F.col("pra_afmeldt")
    )
    # Ineligible versions must still supersede older ones, so null their municipality and filter after deduplication.
    municipality = F.when(
        F.col("pra_kategori").isin(*TURBINE_CATEGORIES) & in_service,
        F.col("pra_bbr_kommune"),
    )
    versions = versions.select(
        "stmp_id",
        "month_start",
        "id",
        municipality.alias("municipality"),
        "pra_inst_el_kw",
    )
    return (
        last_per_key(versions, ["stmp_id", "month_start"], ["id"])
        .filter("municipality is not null")
        .groupBy("month_start", "municipality")
        .agg(
            F.count("*").alias("n_assets"), total("pra_inst_el_kw").alias("capacity_kw")
        )
    )


def compute_capacity_factors(plant_output: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each plant's monthly capacity factor from its registered capacity, counting only hours with readings."""
    # Encode each day's hours as a bitmask to count distinct hours without shuffling one row per hour.
    daily = (
        plant_output.filter("kwh is not null")
        .groupBy("gsrn", F.col("hour_utc").cast("date").alias("day"))
        .agg(
            F.expr("bit_or(shiftleft(1, hour(hour_utc))) as hours"),
            F.sum("kwh").alias("kwh"),
        )
    )
    monthly = daily.groupBy("gsrn", month_start(F.col("day")).alias("month_start")).agg(
        F.sum(F.bit_count("hours")).alias("n_hours"), F.sum("kwh").alias("kwh")
    )
    monthly = materialize(monthly)
    registered_assets = assets.withColumnRenamed("pra_gsrn", "gsrn")
    versions = join_skewed(
        registered_assets,
        monthly,
        ["gsrn"],
        condition=_is_valid_at(F.col("month_start")),
    )
    capacities = versions.groupBy("gsrn", "month_start").agg(
        F.max_by("pra_inst_el_kw", "id").alias("capacity_kw")
    )
    with_capacity = monthly.join(capacities, ["gsrn", "month_start"], "left")
    return with_capacity.withColumn(
        "capacity_factor",
        F.expr("if(capacity_kw > 0, kwh / (capacity_kw * n_hours), null)"),
    )


def _is_valid_at(time: Column) -> Column:
    return is_valid_at(time, F.col("valid_fra"), F.col("valid_til"))


def turbine_master_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the turbine register history with parent and balance-responsible actor, sorted by plant, newest first."""
    history = turbine_master(
        *(
            read_table(spark, data_dir, name)
            for name in ("assets", "asset_periods", "actors")
        )
    )
    # The hash tiebreaker spreads the many rows with a null ``gsrn`` or ``valid_from`` across tasks to avoid skew.
    sort_keys = (
        F.asc_nulls_last("gsrn"),
        F.desc_nulls_first("valid_from"),
        key_hash(history.columns),
    )
    return publish_snapshot(
        history, resolve_job_folder(spark, out_dir, "turbine_master"), sort_keys
    )


def asset_root_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every asset version to its root installation, and flag broken or circular parent links."""
    return resolve_root_assets(read_table(spark, data_dir, "assets"))


def asset_capacity_rollup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Roll up current capacity to every park or parent installation, across all levels of the hierarchy."""
    return sum_descendant_capacity(read_table(spark, data_dir, "assets"), as_of)


def installed_capacity_by_month(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2020, 1, 1),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report in-service turbine capacity per municipality at the start of each month from ``start`` to ``as_of``."""
    months = list_month_starts(start, as_of.date() + timedelta(days=1))
    return installed_capacity(read_table(spark, data_dir, "assets"), months)


def plant_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plant's monthly output with its registered capacity."""
    plant_output = select_plant_output(read_table(spark, data_dir, "meter_readings"))
    return compute_capacity_factors(plant_output, read_table(spark, data_dir, "assets"))
