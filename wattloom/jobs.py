"""Registry of all jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame."""

from wattloom.plans.emissions.audits import (
    declaration_month_readiness,
    edition_restatement,
    undeclared_production,
)
from wattloom.plans.emissions.declarations import (
    clean_plant_declarations,
    co2_factor_imputation,
)
from wattloom.plans.emissions.reports import (
    co2_intensity_by_area,
    consumption_co2_intensity,
    emissions_by_area,
    emissions_by_fuel,
    grid_declaration,
    plant_emissions,
    production_declaration,
    top_emitting_plants,
)
from wattloom.plans.gas.invoices import gas_invoice_coverage
from wattloom.plans.gas.records import replay_arrival_hour
from wattloom.plans.gas.revisions import (
    gas_nomination_imbalance,
    gas_revision_deltas,
    gas_revision_times_utc,
    upsert_latest_gas_revision,
)
from wattloom.plans.ingestion.feeds import (
    feed_delivery_audit,
    ingest_cross_border_flows,
    ingest_plant_feed,
    ingest_regulated_consumption,
    ingest_solar_by_municipality,
    plant_feed_reconciliation,
)
from wattloom.plans.ingestion.settling import (
    backfill_settled_feeds,
    reload_settled_days,
)
from wattloom.plans.ingestion.spreadsheets import (
    ingest_declaration_csv,
    ingest_declaration_workbooks,
    ingest_plant_register_csv,
    ingest_scada_units_csv,
)
from wattloom.plans.ingestion.uploads import (
    export_uploads_csv,
    land_binary_files,
    validate_uploads,
)
from wattloom.plans.market.auctions import (
    auction_coverage_gaps,
    maintenance_rent_loss,
    refile_auctions,
)
from wattloom.plans.market.congestion import (
    congestion_rent_hourly,
    congestion_rent_monthly_statement,
)
from wattloom.plans.market.flows import (
    area_energy_balance,
    flow_origin_tracing,
    signed_border_flows,
)
from wattloom.plans.market.prices import spot_price_daily_summary
from wattloom.plans.masterdata.register import (
    asset_capacity_rollup,
    asset_root_parents,
    installed_capacity_by_month,
    plant_capacity_factor,
    turbine_master_history,
)
from wattloom.plans.masterdata.responsibility import (
    asset_period_conflicts,
    production_by_balance_actor,
)
from wattloom.plans.masterdata.tags import tag_master_changes
from wattloom.plans.production.breakdowns import (
    grid_loss_by_category,
    hydro_by_area,
    plant_by_category,
    plant_readings,
    production_by_local_day,
    solar_by_area,
    wind_by_shore,
    wind_by_size,
)
from wattloom.plans.production.models import (
    plant_profile_clusters,
    wind_next_hour_forecast,
)
from wattloom.plans.production.published import (
    municipality_hour_report,
    municipality_month_report,
    published_newest_page,
    settlement_day_report,
)
from wattloom.plans.production.settlement import publish_settlement_table
from wattloom.plans.storage.compaction import (
    compact_gas_revisions,
    compact_store,
    compact_telemetry_store,
)
from wattloom.plans.storage.serving import (
    delete_published_months,
    deliver_records,
    export_control_totals,
    read_stored_range,
    telemetry_archive_page,
)
from wattloom.plans.telemetry.cables import cable_leak_detection, cable_minute_series
from wattloom.plans.telemetry.leaks import pressure_leak_trend, sf6_density_trend
from wattloom.plans.telemetry.monitors import (
    approx_arrival_delays,
    approx_chatty_tags,
    approx_distinct_samples,
    approx_tag_quantiles,
)
from wattloom.plans.telemetry.quality import (
    telemetry_anomaly_scores,
    telemetry_duplicate_audit,
    telemetry_flatlines,
    telemetry_gaps,
)
from wattloom.plans.telemetry.series import (
    resample_quarter_hours,
    station_hourly_rollup,
    telemetry_time_weighted_hours,
)
from wattloom.plans.weather.catalog import weather_series_catalog
from wattloom.plans.weather.renewables import renewables_from_weather
from wattloom.sources.landing import read_landing_folder
from wattloom.streaming.binary_files import transform_landed_binary_files
from wattloom.streaming.emissions import stream_area_emissions
from wattloom.streaming.nominations import stream_nomination_matches
from wattloom.streaming.refile import (
    refile_gas_by_event_time,
    refile_json_folder,
    refile_telemetry_by_event_time,
    refile_uploads_by_event_time,
    replay_json_hour,
)
from wattloom.streaming.tag_master import tag_master_snapshot
from wattloom.streaming.telemetry import (
    stream_latest_tag_values,
    stream_telemetry_hours,
)
from wattloom.streaming.weather import transform_weather_forecasts

# Jobs whose ``data_dir`` is a landing directory or a store rather than the input table directory.
FOLDER_JOBS = (
    compact_gas_revisions,
    compact_store,
    compact_telemetry_store,
    deliver_records,
    read_landing_folder,
    refile_json_folder,
    replay_json_hour,
)

__all__ = [
    "approx_arrival_delays",
    "approx_chatty_tags",
    "approx_distinct_samples",
    "approx_tag_quantiles",
    "area_energy_balance",
    "asset_capacity_rollup",
    "asset_period_conflicts",
    "asset_root_parents",
    "auction_coverage_gaps",
    "backfill_settled_feeds",
    "cable_leak_detection",
    "cable_minute_series",
    "clean_plant_declarations",
    "co2_factor_imputation",
    "co2_intensity_by_area",
    "congestion_rent_hourly",
    "congestion_rent_monthly_statement",
    "consumption_co2_intensity",
    "declaration_month_readiness",
    "delete_published_months",
    "edition_restatement",
    "emissions_by_area",
    "emissions_by_fuel",
    "export_control_totals",
    "export_uploads_csv",
    "feed_delivery_audit",
    "flow_origin_tracing",
    "gas_invoice_coverage",
    "gas_nomination_imbalance",
    "gas_revision_deltas",
    "gas_revision_times_utc",
    "grid_declaration",
    "grid_loss_by_category",
    "hydro_by_area",
    "ingest_cross_border_flows",
    "ingest_declaration_csv",
    "ingest_declaration_workbooks",
    "ingest_plant_feed",
    "ingest_plant_register_csv",
    "ingest_regulated_consumption",
    "ingest_scada_units_csv",
    "ingest_solar_by_municipality",
    "installed_capacity_by_month",
    "land_binary_files",
    "maintenance_rent_loss",
    "municipality_hour_report",
    "municipality_month_report",
    "plant_by_category",
    "plant_capacity_factor",
    "plant_emissions",
    "plant_feed_reconciliation",
    "plant_profile_clusters",
    "plant_readings",
    "pressure_leak_trend",
    "production_by_balance_actor",
    "production_by_local_day",
    "production_declaration",
    "publish_settlement_table",
    "published_newest_page",
    "read_stored_range",
    "refile_auctions",
    "refile_gas_by_event_time",
    "refile_telemetry_by_event_time",
    "refile_uploads_by_event_time",
    "reload_settled_days",
    "renewables_from_weather",
    "replay_arrival_hour",
    "resample_quarter_hours",
    "settlement_day_report",
    "sf6_density_trend",
    "signed_border_flows",
    "solar_by_area",
    "spot_price_daily_summary",
    "station_hourly_rollup",
    "stream_area_emissions",
    "stream_latest_tag_values",
    "stream_nomination_matches",
    "stream_telemetry_hours",
    "tag_master_changes",
    "tag_master_snapshot",
    "telemetry_anomaly_scores",
    "telemetry_archive_page",
    "telemetry_duplicate_audit",
    "telemetry_flatlines",
    "telemetry_gaps",
    "telemetry_time_weighted_hours",
    "top_emitting_plants",
    "transform_landed_binary_files",
    "transform_weather_forecasts",
    "turbine_master_history",
    "undeclared_production",
    "upsert_latest_gas_revision",
    "validate_uploads",
    "weather_series_catalog",
    "wind_by_shore",
    "wind_by_size",
    "wind_next_hour_forecast",
]
