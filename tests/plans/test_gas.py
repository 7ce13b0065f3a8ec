import random
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    append_input_rows,
    interrupted_after,
    to_sorted_rows,
)
from wattloom import jobs
from wattloom.plans.gas import sql
from wattloom.sources.upserts import UpsertTable

RECORD = {
    "file_id": 1,
    "arrived_at": "2021-10-01",
    "dataset": "allocation",
    "gasday": "2021-10-01T06:00:00",
    "point_code": "hub",
    "player_code": "p",
}


def test_replay_adds_only_new_records_from_requested_hour(spark, data_dir, out_dir):
    remarks_by_arrival = {
        "2021-11-01 05:59": "aab",
        "2021-11-01 06:00": "bcc",
        "2021-11-01 07:00": "d",
    }
    rows = [
        {"arrived_at": ts, "remark": remark}
        for ts, remarks in remarks_by_arrival.items()
        for remark in remarks
    ]
    rows += [
        {"gasday": "2021-10-02T06:00:00", "arrived_at": ts, "remark": "e"}
        for ts in remarks_by_arrival
    ]
    rows += [
        {"gasday": day, "arrived_at": "2021-11-01 06:30", "remark": "f"}
        for day in ("2009-01-01T06:00:00", "soon", None)
    ]
    append_input_rows(data_dir, "gas_records", rows, **RECORD)

    def replay_and_get_remarks(hour: str) -> str:
        return "".join(
            remark
            for (remark,) in to_sorted_rows(
                jobs.replay_arrival_hour(spark, data_dir, out_dir, hour=hour).select(
                    "remark"
                )
            )
        )

    assert replay_and_get_remarks("2021-11-01T06") == "aabcef"
    files = list_data_files(out_dir)
    assert sum("day=02" in name for name in files) == 1
    assert replay_and_get_remarks("2021-11-01T06") == "aabcef"
    assert list_data_files(out_dir) == files
    assert replay_and_get_remarks("2021-11-01T07") == "aabcdef"


def test_replay_adds_no_records_to_store_written_by_stream(spark, tiny_dir, out_dir):
    streamed_rows = to_sorted_rows(
        jobs.refile_gas_by_event_time(spark, tiny_dir, out_dir)
    )
    assert_same_rows(jobs.replay_arrival_hour(spark, tiny_dir, out_dir), streamed_rows)


def test_late_arriving_older_revision_does_not_overwrite_newer_one(
    spark, data_dir, out_dir
):
    revisions = [
        ("2021-10-05", 1),
        (None, 9),
        ("2021-10-04", 9),
        ("2021-10-05", 2),
        ("2021-10-06", None),
    ]
    for (rev_date, quantity), expected_quantity in zip(revisions, [1, 1, 1, 2, None]):
        append_input_rows(
            data_dir,
            "gas_records",
            [{"rev_date": rev_date, "quantity_kwh": quantity}, {"point_code": None}],
            **RECORD,
        )
        assert to_sorted_rows(
            jobs.upsert_latest_gas_revision(
                spark, data_dir, out_dir, n_batches=1
            ).select("quantity_kwh")
        ) == [(expected_quantity,)]
    assert spark.read.parquet(f"{out_dir}/gas_current/quarantine").count() == 1


def test_upsert_applies_late_file_with_earlier_arrival_time(spark, data_dir, out_dir):
    append_input_rows(
        data_dir,
        "gas_records",
        [{"quantity_kwh": 1, "arrived_at": "2021-10-09"}],
        **RECORD,
    )
    jobs.upsert_latest_gas_revision(spark, data_dir, out_dir)
    append_input_rows(
        data_dir,
        "gas_records",
        [{"quantity_kwh": 2}, {"quantity_kwh": 2, "player_code": "q"}],
        **RECORD,
    )
    upserted_df = jobs.upsert_latest_gas_revision(spark, data_dir, out_dir)
    assert_same_rows(
        upserted_df.select("player_code", "quantity_kwh"), [("p", 2), ("q", 2)]
    )


@pytest.mark.parametrize("n_batches", [2, 5])
def test_upsert_result_is_independent_of_batch_count_and_interruptions(
    spark, tiny_dir, out_dir, n_batches
):
    with interrupted_after(UpsertTable, "upsert", calls=2):
        jobs.upsert_latest_gas_revision(spark, tiny_dir, out_dir, n_batches=n_batches)
    upserted_df = jobs.upsert_latest_gas_revision(spark, tiny_dir, out_dir, n_batches=1)
    assert_matches_sql(upserted_df, tiny_dir, sql.UPSERT_LATEST_GAS_REVISION)


@pytest.mark.parametrize(
    "name",
    ["gas_revision_deltas", "gas_nomination_imbalance", "gas_revision_times_utc"],
)
def test_jobs_match_sql_for_series_with_many_revisions(spark, data_dir, name):
    rng = random.Random(3)
    rows = [
        {
            "dataset": rng.choice(["allocation", "nomination", "balance"]),
            "gasday": rng.choice(
                [
                    "2021-10-30T06:00:00",
                    "2021-10-31T00:00:00",
                    "2021-10-31T06:00:00",
                    "2021-11-01T06:00:00",
                ]
            ),
            "rev_date": rng.choice(
                [
                    None,
                    *[at("2021-10-31") + timedelta(minutes=20 * rng.randrange(15))] * 9,
                ]
            ),
            "quantity_kwh": rng.choice([None, -5, 0, 2**40]),
        }
        for _ in range(600)
    ]
    append_input_rows(data_dir, "gas_records", rows, **RECORD)
    assert (
        assert_matches_sql(
            getattr(jobs, name)(spark, data_dir), data_dir, getattr(sql, name.upper())
        )
        > 0
    )
