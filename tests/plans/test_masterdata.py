import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    append_input_rows,
    on,
)
from wattloom import jobs
from wattloom.plans.masterdata import sql


def make_validity_range(start: str | None, end: str | None) -> dict:
    return {"valid_fra": start, "valid_til": end}


def test_turbine_history_combines_validity_ranges_without_joining_on_them(
    spark, data_dir
):
    assets = [
        {
            "id": 1,
            "stmp_id": 10,
            "pra_gsrn": "park",
            "pra_kategori": "M",
            "pra_tilh_anlaeg": 99,
        },
        {
            "id": 2,
            "stmp_id": 20,
            "pra_gsrn": "mill",
            "pra_kategori": "W",
            "pra_tilh_anlaeg": 1,
        },
        {"id": 3, "stmp_id": 30, "pra_gsrn": "no series", "pra_kategori": "W"},
        {"id": 4, "stmp_id": 20, "pra_gsrn": "no turbine", "pra_kategori": "K"},
    ]
    append_input_rows(
        data_dir, "assets", assets, **make_validity_range("2010-01-01", "2015-01-01")
    )
    period = {
        "pra_c106": 20,
        "ba_c14": 7,
        "tso_c189": "a",
        **make_validity_range("2016-03-14 02:30:00.5", "2020-01-01"),
    }
    periods = [
        period,
        {**period, "tso_c189": "b"},
        {**period, "valid_til": None},
        {"pra_c106": 30, "ba_c14": 7},
    ]
    append_input_rows(data_dir, "asset_periods", periods)
    append_input_rows(
        data_dir,
        "actors",
        [
            {
                "stmp_id": 7,
                "ba_kort_navn": "ACT",
                **make_validity_range("2000-01-01", "2099-12-31"),
            }
        ],
    )
    history_df = jobs.turbine_master_history(spark, data_dir)
    assert_same_rows(
        history_df.select(
            "gsrn", "parent_gsrn", "actor_short_name", "valid_from", "valid_to"
        ),
        [
            ("park", None, None, None, None),
            ("mill", "park", "ACT", "2016-03-14 02:30:00", "2015-01-01 00:00:00"),
            ("mill", "park", "ACT", "2016-03-14 02:30:00", None),
        ],
    )


def test_turbine_snapshot_is_sorted_by_gsrn_then_valid_from_descending(
    spark, sample_dir, out_dir
):
    jobs.turbine_master_history(spark, sample_dir, out_dir)
    stored_rows = [
        row
        for path in sorted(list_data_files(out_dir))
        for row in pq.read_table(f"{out_dir}/{path}").to_pylist()
    ]
    newest_first = sorted(
        stored_rows, key=lambda row: row["valid_from"] or "open", reverse=True
    )
    assert stored_rows == sorted(
        newest_first, key=lambda row: (row["gsrn"] is None, row["gsrn"] or "")
    )


def test_conflicts_are_checked_against_all_earlier_periods(spark, data_dir):
    year_ranges = [
        ("2010", "2014"),
        ("2010", "2014"),
        ("2011", "2012"),
        ("2014", "2015"),
        ("2016", None),
        ("2017", "2017"),
    ]
    periods = [
        make_validity_range(f"{start}-01-01", end and f"{end}-01-01")
        for start, end in year_ranges
    ]
    append_input_rows(
        data_dir,
        "asset_periods",
        [
            *periods,
            make_validity_range("2016-01-01", "2099-12-31"),
            make_validity_range(None, "2030-01-01"),
        ],
        pra_c106=1,
    )
    conflicts_df = jobs.asset_period_conflicts(spark, data_dir)
    actual_df = conflicts_df.selectExpr(
        "year(valid_fra)", "year(valid_til)", "year(covered_until)", "conflict_type"
    )
    assert_same_rows(
        actual_df, [(2011, 2012, 2014, "overlap"), (2016, 2099, 2015, "gap")]
    )


def test_balance_responsibility_reverts_to_earlier_actor_after_nested_period(
    spark, data_dir
):
    append_input_rows(
        data_dir, "assets", [{"id": 1}, {"id": 2}], stmp_id=10, pra_gsrn="1"
    )
    periods = [
        (5, None, "2021-02-02"),
        (9, "2021-01-10", "2021-01-12"),
        (8, "2021-01-10", "2021-01-11"),
        (None, "2021-01-12", None),
    ]
    append_input_rows(
        data_dir,
        "asset_periods",
        [
            {"ba_c14": actor, **make_validity_range(*bounds)}
            for actor, *bounds in periods
        ],
        pra_c106=10,
    )
    days = ["01-09", "01-10", "01-11", "01-12", "01-12", "02-01", "02-02"]
    append_input_rows(
        data_dir,
        "meter_readings",
        [{"timestamp_utc": f"2021-{day}"} for day in days],
        dataset="plant",
        gsrn="1",
        qnt=1.0,
    )
    january = on("2021-01-01")
    february = on("2021-02-01")
    expected = [
        (january, 5, 1, 3),
        (january, 8, 1, 1),
        (january, 9, 1, 1),
        (february, 5, 1, 1),
        (february, None, 1, 1),
    ]
    assert_same_rows(
        jobs.production_by_balance_actor(spark, data_dir).drop("kwh"), expected
    )


def test_tag_change_detection_compares_distinct_rows_per_tag(spark, data_dir):
    snapshots = {
        "2021-11-01": [
            ("same", None),
            ("doubled", "a"),
            ("split", "a"),
            ("retyped", "a"),
            ("away", "a"),
            (None, "a"),
        ],
        "2021-11-02": [
            ("same", None),
            ("doubled", "a"),
            ("doubled", "a"),
            ("split", "a"),
            ("split", "A"),
            ("retyped", ""),
        ],
        "2021-11-05": [(None, "b")],
        "2021-11-06": [("away", "a")],
    }
    rows = [
        {"delivered_at": day, "infopunkt": tag, "twtyp": tag_type}
        for day, tags in snapshots.items()
        for tag, tag_type in tags
    ]
    append_input_rows(data_dir, "telemetry_tags", rows)
    expected = [
        (2, "split", "changed"),
        (2, "retyped", "changed"),
        (2, "away", "removed"),
        (6, "away", "added"),
    ]
    expected += [(5, tag, "removed") for tag in ("same", "doubled", "split", "retyped")]
    assert_same_rows(
        jobs.tag_master_changes(spark, data_dir).selectExpr(
            "day(delivered_at)", "tag", "change_type"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def tangled_register(spark, tmp_path_factory) -> str:
    """Write a randomized register of a few plants with many overlapping versions and periods.

    Validity bounds often equal a reading timestamp, which exercises the boundary conditions.
    """
    register_dir = str(tmp_path_factory.mktemp("register"))
    rng = random.Random(4)
    timestamps = [
        at(f"2021-{month:02}-01") + timedelta(days=day)
        for month in (1, 2, 3, 4)
        for day in (0, 9, 19)
    ]

    def choose_or_null(*values):
        return rng.choice([None, *values])

    def make_asset(asset_id: int) -> dict:
        return {
            **{
                "id": asset_id,
                "stmp_id": rng.randrange(12),
                "pra_gsrn": choose_or_null(*"abcdefgh"),
            },
            **{
                "pra_kategori": choose_or_null(*"MWWK"),
                "pra_tilh_anlaeg": choose_or_null(*range(45)),
                "pra_bbr_kommune": choose_or_null("1", "2"),
            },
            **{
                "pra_idrift": choose_or_null(
                    timestamps[0].date(), timestamps[3].date()
                ),
                "pra_afmeldt": choose_or_null(None, timestamps[6].date()),
            },
            **{
                "pra_inst_el_kw": choose_or_null(0.0, -1.0, 2.5, 600.0),
                **make_validity_range(
                    choose_or_null(*timestamps), choose_or_null(*timestamps)
                ),
            },
        }

    def make_period() -> dict:
        keys = {
            "pra_c106": choose_or_null(*range(12)),
            "ba_c14": choose_or_null(-1, 1, 2, 3),
            "tso_c189": choose_or_null("x"),
        }
        return {
            **keys,
            **make_validity_range(
                choose_or_null(*timestamps), choose_or_null(None, *timestamps)
            ),
        }

    append_input_rows(register_dir, "assets", map(make_asset, range(40)))
    append_input_rows(register_dir, "asset_periods", [make_period() for _ in range(70)])
    append_input_rows(
        register_dir,
        "actors",
        [
            {
                "stmp_id": n % 3,
                "ba_kort_navn": choose_or_null("A"),
                **make_validity_range(
                    choose_or_null(*timestamps), choose_or_null(*timestamps)
                ),
            }
            for n in range(6)
        ],
    )
    readings = [
        {
            "gsrn": choose_or_null(*"abcdefghz"),
            "timestamp_utc": rng.choice(timestamps),
            "qnt": choose_or_null(1.0, 7.5),
        }
        for _ in range(400)
    ]
    append_input_rows(register_dir, "meter_readings", readings, dataset="plant")
    return register_dir


@pytest.mark.parametrize(
    "name",
    [
        "turbine_master_history",
        "asset_root_parents",
        "asset_capacity_rollup",
        "installed_capacity_by_month",
        "plant_capacity_factor",
        "asset_period_conflicts",
        "production_by_balance_actor",
    ],
)
def test_job_matches_sql_on_randomized_register(spark, tangled_register, name):
    assert (
        assert_matches_sql(
            getattr(jobs, name)(spark, tangled_register),
            tangled_register,
            getattr(sql, name.upper()),
        )
        > 0
    )
