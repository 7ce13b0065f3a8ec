from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    read_csv_records,
    list_data_files,
    append_input_rows,
    create_df,
    on,
    list_partition_folders,
    to_sorted_rows,
    run_sql,
)
from wattloom import jobs
from wattloom.errors import DataQualityError
from wattloom.plans.market import sql
from wattloom.plans.market.flows import trace_origins

FEBRUARY_PARAMS = {"start": on("2021-02-01"), "as_of": at("2021-03-10")}


def make_poll_record(
    seq: int,
    horizon: str,
    corridor: str,
    capacity,
    price,
    *maintenances,
    from_date: str | None = None,
) -> dict:
    """Build an auction poll record for delivery in February 2021. Jobs must ignore its second result."""
    results = [(capacity, price), (9999.0, 9999.0)]
    from_date = from_date or ("2021-01-15" if horizon == "monthly" else "2020-11-01")
    response = [(results, list(maintenances))]
    return {
        "seq": seq,
        "horizon": horizon,
        "from_date": from_date,
        "corridor": corridor,
        "response": response,
    }


@pytest.fixture
def market(spark, data_dir) -> str:
    maintenance = ("2021-02-10T06:20:00Z", "2021-02-10T08:00:00Z", 40.0)
    ignored_maintenance = ("2021-02-20T00:00:00Z", "2021-02-21T00:00:00Z", 0.0)
    polls = [
        {
            **make_poll_record(10, "monthly", "D1-DE", 1.0, 1.0),
            "response": [([], []), ([(7.0, 7.0)], [])],
        },
        make_poll_record(
            11, "monthly", "D1-DE", 100.0, 2.0, maintenance, ignored_maintenance
        ),
        make_poll_record(12, "monthly", "D1-DE", 555.0, 5.0),
        make_poll_record(
            13, "monthly", "DE-D1", 50.0, 1.0, ("tbd", "2021-02-10T08:00:00Z", 0.0)
        ),
        make_poll_record(14, "yearly", "D1-DE", 200.0, 1.5),
        make_poll_record(15, "yearly", "DE-D1", 80.0, 0.5),
    ]
    append_input_rows(data_dir, "auctions", polls)
    eur_rates = {
        "2020-12-30": 744.0,
        "2020-12-31": None,
        "2021-02-01": 743.0,
        "2021-02-02": 744.0,
    }
    append_input_rows(
        data_dir,
        "currency_rates",
        [{"rate_date": day, "eur": eur} for day, eur in eur_rates.items()],
    )
    return data_dir


def test_hourly_congestion_rent_matches_hand_calculated_values(spark, market, out_dir):
    hourly_df = jobs.congestion_rent_hourly(
        spark, market, out_dir, **FEBRUARY_PARAMS, strict=True
    )
    metrics_df = hourly_df.select(
        "export_capacity", "import_capacity", *hourly_df.columns[-6:]
    )
    assert Counter(to_sorted_rows(metrics_df)) == {
        (-300.0, 130.0, 744.0, 743.5, 250.0, 340.0, 1858.75, 2529.6): 669,
        (-240.0, 130.0, 744.0, 743.5, 130.0, 340.0, 966.55, 2529.6): 3,
    }
    assert list_partition_folders(f"{out_dir}/congestion_rent") == [
        "year=2021/month=02/border=D1-DE"
    ]
    stored_df = spark.read.parquet(f"{out_dir}/congestion_rent")
    assert_same_rows(stored_df.select(hourly_df.columns), hourly_df)
    reduced_capacity_df = stored_df.filter("month_exp_cap = 40").select("utc_time")
    assert_same_rows(
        reduced_capacity_df,
        [("2021-02-10T06:00",), ("2021-02-10T07:00",), ("2021-02-10T08:00",)],
    )


def test_rerun_overwrites_history_with_corrected_auctions(spark, market, out_dir):
    jobs.congestion_rent_hourly(spark, market, out_dir, **FEBRUARY_PARAMS)
    append_input_rows(
        market, "auctions", [make_poll_record(1, "monthly", "D1-DE", 10.0, 2.0)]
    )
    jobs.congestion_rent_hourly(spark, market, out_dir, **FEBRUARY_PARAMS)
    assert (
        to_sorted_rows(
            spark.read.parquet(f"{out_dir}/congestion_rent").select("month_exp_cap")
        )
        == [(10.0,)] * 672
    )


def test_missing_auction_or_rate_yields_nulls_or_raises_in_strict_mode(
    spark, market, out_dir
):
    march_params = {"start": on("2021-03-01"), "as_of": at("2021-04-01")}
    with pytest.raises(DataQualityError, match="month_exp.*month_imp.*rate_mean"):
        jobs.congestion_rent_hourly(spark, market, out_dir, **march_params, strict=True)
    assert list_data_files(out_dir) == {}
    hourly_df = jobs.congestion_rent_hourly(spark, market, out_dir, **march_params)
    assert set(
        to_sorted_rows(
            hourly_df.select("export_capacity", "monthly_rent_dkk", "yearly_rent_dkk")
        )
    ) == {(None, None, 2529.6)}


def test_explicit_borders_preserve_direction(spark, market):
    hourly_df = jobs.congestion_rent_hourly(
        spark, market, **FEBRUARY_PARAMS, borders=["DE-D1", "X-Y", "nonsense"]
    )
    actual = set(to_sorted_rows(hourly_df.select("border", "export_capacity")))
    assert actual == {("DE-D1", -130.0), ("X-Y", None)}


def test_monthly_statement_counts_incomplete_hours_and_accumulates_ytd_rent(
    spark, market
):
    statement_df = jobs.congestion_rent_monthly_statement(
        spark, market, start=on("2021-02-01"), as_of=at("2021-04-01")
    )
    february_rent = 669 * 1858.75 + 3 * 966.55 + 672 * 2529.6
    march_rent = 744 * 2529.6
    expected = [
        (672, 0, february_rent, february_rent),
        (744, 744, march_rent, february_rent + march_rent),
    ]
    assert_same_rows(
        statement_df.select("n_hours", "n_incomplete", "rent_dkk", "ytd_rent_dkk"),
        expected,
    )


@pytest.mark.parametrize(
    "name", ["congestion_rent_hourly", "congestion_rent_monthly_statement"]
)
def test_rent_matches_sql_when_maintenance_windows_overlap_and_span_months(
    spark, market, name
):
    maintenances = {
        ("monthly", "D1-DE"): ("2021-01-20T00:00:00Z", "2021-02-01T00:59:59Z", 1.0),
        ("monthly", "DE-D1"): ("2021-02-28T23:00:00Z", "9999-12-31T23:00:00Z", None),
        ("yearly", "D1-DE"): ("2021-01-31T23:00:00Z", "2021-04-01T00:00:00Z", 0.0),
        ("yearly", "DE-D1"): ("2021-02-20T00:00:00Z", "2021-02-10T00:00:00Z", 2.0),
    }
    polls = [
        make_poll_record(seq, *key, 70.0, 1.25, maintenance)
        for seq, (key, maintenance) in enumerate(maintenances.items())
    ]
    append_input_rows(market, "auctions", polls)
    assert (
        assert_matches_sql(
            getattr(jobs, name)(spark, market), market, getattr(sql, name.upper())
        )
        > 0
    )


def test_maintenance_is_clipped_to_delivery_period(spark, data_dir):
    intervals = {
        "inside": ("2021-02-10T06:20:00Z", "2021-02-10T08:00:00Z"),
        "one hour": ("2021-02-10T06:50:00Z", "2021-02-10T06:10:00Z"),
        "around": ("2020-01-01T00:00:00Z", "2030-01-01T00:00:00Z"),
        "inverted": ("2021-02-10T07:00:00Z", "2021-02-10T06:00:00Z"),
        "after": ("2021-03-01T00:00:00Z", "2021-03-02T00:00:00Z"),
        "open": ("2021-02-10T07:00:00Z", None),
    }
    polls = [
        make_poll_record(seq, "monthly", name, 100.0, 2.0, (*bounds, 40.0))
        for seq, (name, bounds) in enumerate(intervals.items())
    ]
    append_input_rows(data_dir, "auctions", polls)
    losses_df = jobs.maintenance_rent_loss(spark, data_dir).select(
        "corridor", "n_hours", "lost_eur"
    )
    assert_same_rows(
        losses_df,
        [("inside", 3, 360.0), ("one hour", 1, 120.0), ("around", 672, 80640.0)],
    )


def test_coverage_gaps_are_reported_in_both_directions(spark, data_dir):
    invalid_polls = [
        {"seq": seq, "response": response}
        for seq, response in enumerate([None, [], [None], [(None, None)]])
    ]
    append_input_rows(
        data_dir,
        "auctions",
        invalid_polls,
        horizon="monthly",
        from_date="2021-01-31",
        corridor="B-A",
    )
    gaps_df = jobs.auction_coverage_gaps(spark, data_dir, **FEBRUARY_PARAMS).drop(
        "delivery_start"
    )
    assert_same_rows(
        gaps_df,
        [
            ("B-A", "monthly", 4),
            ("A-B", "monthly", 0),
            ("B-A", "yearly", 0),
            ("A-B", "yearly", 0),
        ],
    )


def test_archive_deduplicates_polls_keeping_first_seq(spark, data_dir, out_dir):
    responses = [
        None,
        [],
        None,
        [([(1.0, None)], None)],
        [([(1.0, None)], [])],
        [([(1.0, None)], None)],
    ]
    polls = [
        {"seq": seq, "horizon": "monthly", "response": response}
        for seq, response in enumerate(responses)
    ]
    append_input_rows(
        data_dir,
        "auctions",
        [*polls, {"seq": 8, "horizon": "yearly"}, {"seq": 9, "horizon": "daily"}],
        from_date="2021-05-09",
    )
    for _ in range(2):
        archive_df = jobs.refile_auctions(spark, data_dir, out_dir)
        assert_same_rows(
            archive_df.select("seq", "n_polls"),
            [(0, 2), (1, 1), (3, 2), (4, 1), (8, 1)],
        )
    assert_matches_sql(archive_df, data_dir, sql.REFILE_AUCTIONS)
    assert list_partition_folders(f"{out_dir}/auctions") == [
        "monthly/year=2021/month=05",
        "yearly/year=2021",
    ]


def test_signed_flows_are_exported_with_totals(spark, tiny_dir, out_dir):
    quantities = [
        qnt or 0
        for *_, qnt in to_sorted_rows(
            jobs.signed_border_flows(spark, tiny_dir, out_dir)
        )
    ]
    assert min(quantities) < 0
    assert len(read_csv_records(f"{out_dir}/signed_border_flows/csv")) == len(
        quantities
    )
    (totals,) = read_csv_records(f"{out_dir}/signed_border_flows/totals")
    assert float(totals["qnt"].replace(",", ".")) == pytest.approx(sum(quantities))


def test_trace_origins_handles_cycles_and_stops_at_areas_without_production(spark):
    flow_ts = "2021-01-01 12:15"
    far_future_ts = "9999-12-31 13:00"
    edges = [
        ("A", "B", 1.0),
        ("B", "A", 1.0),
        ("B", "X", 2.0),
        ("X", "Y", 5.0),
        ("A", "Y", 0.0),
        ("A", "A", 9.0),
    ]
    flows_df = create_df(
        spark,
        "timestamp_utc timestamp_ntz, in_area string, out_area string, qnt double",
        [(flow_ts, *edge) for edge in edges],
    )
    production_rows = [
        ("plant", flow_ts, "A", 1.0),
        ("wind", flow_ts, "B", 1.0),
        ("solar", flow_ts, "C", 3.0),
        ("plant", far_future_ts, "A", 1.0),
    ]
    ignored_rows = [
        ("plant", flow_ts, "A", -7.0),
        ("loss", flow_ts, "X", 7.0),
        ("wind", flow_ts, None, 7.0),
    ]
    readings_df = create_df(
        spark,
        "dataset string, timestamp_utc timestamp_ntz, price_area string, qnt double",
        production_rows + ignored_rows,
    )
    expected = {
        "AA": 4 / 7,
        "AB": 1 / 7,
        "AX": 2 / 7,
        "BA": 1 / 7,
        "BB": 2 / 7,
        "BX": 4 / 7,
        "CC": 1.0,
    }
    assert_same_rows(
        trace_origins(flows_df, readings_df),
        [(at("2021-01-01 12:00"), *pair, share) for pair, share in expected.items()],
    )


def test_trace_origins_returns_no_rows_for_hour_without_production(spark):
    flow_schema = (
        "timestamp_utc timestamp_ntz, in_area string, out_area string, qnt double"
    )
    readings_df = create_df(
        spark,
        "dataset string, timestamp_utc timestamp_ntz, price_area string, qnt double",
        [],
    )
    assert (
        trace_origins(
            create_df(spark, flow_schema, [("9999-01-01", "A", "B", 1.0)]), readings_df
        ).count()
        == 0
    )


def test_origin_shares_match_fixed_point_iteration(spark, sample_dir):
    supplies = defaultdict(dict)
    for hour, area, source, qnt in to_sorted_rows(
        run_sql(sample_dir, sql.HOURLY_SUPPLIES)
    ):
        supplies[hour, area][source] = qnt
    producer_supplies = {
        hour_area: sources
        for hour_area, sources in supplies.items()
        if hour_area[1] in sources
    }

    shares = {hour_area: {} for hour_area in producer_supplies}
    for _ in range(300):
        for (hour, area), sources in producer_supplies.items():
            weighted_shares = Counter()
            for source, qnt in sources.items():
                origin_shares = (
                    {source: 1.0}
                    if source == area
                    else shares.get((hour, source), {source: 1.0})
                )
                weighted_shares.update(
                    {
                        origin: share * qnt / sum(sources.values())
                        for origin, share in origin_shares.items()
                    }
                )
            shares[hour, area] = weighted_shares
    expected = [
        (*hour_area, origin, share)
        for hour_area, origin_shares in shares.items()
        for origin, share in origin_shares.items()
    ]
    assert expected
    assert_same_rows(jobs.flow_origin_tracing(spark, sample_dir), expected)
