"""The platform's input tables and their declared schemas.

Each table is a Parquet file or folder at ``<data_dir>/<name>.parquet``. Missing columns are read as null and extra
columns are ignored. Timestamps are in UTC, except ``gas_records.rev_date``, which is in local time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import FILES_PER_BATCH
from wattloom.sources.filesystem import existing_child_paths
from wattloom.sources.landing import new_files_reader

# The string and numeric columns of a plant declaration.
DECLARATION_STRING_COLUMNS = "aar vrkgsrn kilde vrk_id vrkkortnavn prisomraade vaerkstype bkode rapgrp snap scada".split()
DECLARATION_NUMERIC_COLUMNS = (
    "elbrmwhlev gjialtpermwh elbrmwh andelelprod co2kwh so2kwh noxkwh nmvockwh ch4kwh cokwh n2okwh partiklerkwh "
    "flyveaskekwh slaggekwh afsvovlkwh affaldkwh faktor200 faktor125 co2oprkwh"
).split()

# The production series in ``meter_readings``. The only other series is 'loss'.
PRODUCTION_DATASETS = ("plant", "hydro", "solar", "wind")

SCHEMAS = {
    "telemetry": "id bigint, ts timestamp_ntz, tag string, reading double, inserted_at timestamp_ntz",
    "telemetry_tags": """
        infopunkt string, b1t string, b2t string, b3t string, b4t string, b5t string, tw123t string,
        kbereicht string, twakst string, twdimt string, twtyp string, delivered_at timestamp_ntz""",
    "meter_readings": """
        dataset string, timestamp_utc timestamp_ntz, price_area string, gsrn string, product_type string,
        main_energy string, municipality_code string, production_category string, offshore_label string,
        is_offshore boolean, grid_area_market string, grid_area_tso_net string, grid_area_interconnector string,
        qnt double""",
    "published_production": """
        row_id bigint, report string, hour_utc timestamp_ntz, month_start date, price_area string,
        municipality_no string, central_mwh double, decentral_mwh double, commercial_mwh double,
        onshore_lt50_mwh double, onshore_ge50_mwh double, offshore_lt100_mwh double, offshore_ge100_mwh double,
        solar_lt10_mwh double, solar_10_40_mwh double, solar_ge40_mwh double, solar_self_mwh double,
        hydro_mwh double, solar_mwh double, onshore_mwh double, offshore_mwh double, thermal_mwh double""",
    "plant_declarations": ", ".join(
        f"{name} string"
        for name in DECLARATION_STRING_COLUMNS + DECLARATION_NUMERIC_COLUMNS
    ),
    "auctions": """
        seq bigint, horizon string, from_date date, corridor string,
        response array<struct<
            results: array<struct<offered_capacity: double, auction_price: double>>,
            maintenances: array<struct<period_start: string, period_stop: string, reduced_offered_cap: double>>>>""",
    "currency_rates": "rate_date date, eur double",
    "gas_records": """
        file_id bigint, arrived_at timestamp_ntz, dataset string, gasday string, point_code string,
        player_code string, quantity_kwh bigint, rev_date timestamp_ntz, remark string""",
    "assets": """
        id bigint, stmp_id bigint, valid_fra timestamp_ntz, valid_til timestamp_ntz, pra_gsrn string,
        pra_kort_navn string, pra_navn string, pra_kategori string, pra_tilh_anlaeg bigint, pra_idrift date,
        pra_afmeldt date, pra_bbr_kommune string, pra_plac_type string, pra_utm_x double, pra_utm_y double,
        pra_utm_precision string, pra_inst_el_kw double, pra_model string, pra_fabrikat string, pra_rotor double,
        pra_nav_hoejde double, pra_fuldlast_saldo double, pra_fuldlast_kvote double,
        pra_fuldlast_tidspunkt timestamp_ntz""",
    "asset_periods": """
        pra_c106 bigint, ba_c14 bigint, tso_c189 string, valid_fra timestamp_ntz, valid_til timestamp_ntz""",
    "actors": """
        stmp_id bigint, ba_kort_navn string, ba_fuldt_navn string, valid_fra timestamp_ntz,
        valid_til timestamp_ntz""",
    "source_files": """
        file_id bigint, feed string, source_id bigint, data_day date, arrived_at timestamp_ntz, file_text string,
        file_bytes binary""",
    "weather_files": "file_id bigint, model string, run_at timestamp_ntz, arrived_at timestamp_ntz, file_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's fetched or uploaded files, one row per file."""
    return read_table(spark, data_dir, "source_files").filter(F.col("feed") == feed)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream using ``new_files_reader``."""
    if not existing_child_paths(spark, str(data_dir), [f"{name}.parquet"]):
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")
    reader = new_files_reader(spark, files_per_batch, bytes_per_batch).schema(
        SCHEMAS[name]
    )
    # A streaming source path cannot be a single file, but a glob pattern matches either a file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
