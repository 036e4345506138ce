import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod, xxhash64

from starloom.registry import EXTRACT_SCHEMA, Registry
from starloom.sql import DISTINCT_CHANGES, KEY_COLUMNS, all_not_null
from starloom.streaming import sql
from starloom.streaming.daily_activity import DailyActivity
from starloom.streaming.feed import stream_changes
from starloom.streaming.fleet_state import LatestState, LiveFleetCounts
from starloom.streaming.landing import LandingIngest
from starloom.streaming.late_changes import LateChangeRouter
from starloom.streaming.reregistrations import Reregistrations
from starloom.streaming.star_upkeep import CHANGE_STAR, StarUpdater
from tests.support import (
    assert_matches_sql,
    change,
    list_data_files,
    make_extract_df,
    make_change_feed_df,
    collect_sorted_rows,
    count_rows_written,
    vehicle,
    write_csv,
)

OLD_TIMESTAMP = datetime(2001, 1, 1).timestamp()


@pytest.fixture
def root(tmp_path):
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands changes and runs a job from its checkpoint to process them."""

    def land_and_run(job, changes):
        changes_df = (
            make_change_feed_df(spark, changes)
            if isinstance(changes, list)
            else changes
        )
        changes_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream_df = stream_changes(spark, f"{tmp_path}/landing")
        job.start(stream_df, availableNow=True).awaitTermination()
        return job.read()

    return land_and_run


def crash_before_commit(job):
    """Patch a job to fail after writing a micro-batch, before Spark commits the checkpoint."""
    original_apply = job.apply

    def apply_and_crash(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("a failure made up for the test")

    job.apply = apply_and_crash
    return job


def make_out_of_order_deliveries(changes_df):
    """Split changes by hash, ignoring event time, into two deliveries that overlap by a third."""
    bucket = pmod(xxhash64("change_id"), 3)
    return changes_df.where(bucket != 0), changes_df.where(bucket != 1)


@pytest.mark.parametrize(
    "job_type, expected",
    [
        pytest.param(DailyActivity, sql.STREAM_DAILY_ACTIVITY, id="daily activity"),
        pytest.param(LatestState, sql.STREAM_LATEST_STATE, id="latest state"),
        pytest.param(LiveFleetCounts, sql.STREAM_LIVE_FLEET_COUNTS, id="fleet counts"),
        pytest.param(Reregistrations, sql.STREAM_REREGISTRATIONS, id="reregistrations"),
    ],
)
def test_job_tolerates_out_of_order_data_duplicates_and_crash(
    spark, dirty_dir, root, deliver, job_type, expected
):
    registry = Registry(spark, dirty_dir)
    first_df, second_df = make_out_of_order_deliveries(registry.changes())
    if job_type is LiveFleetCounts:
        job_type(spark, root).seed(registry.extract())
    deliver(job_type(spark, root), first_df)
    with pytest.raises(StreamingQueryException, match="made up"):
        deliver(crash_before_commit(job_type(spark, root)), second_df)
    assert_matches_sql(deliver(job_type(spark, root), []), dirty_dir, expected)


def test_last_batch_replay_is_idempotent_after_compaction(spark, root):
    job = DailyActivity(spark, root)
    batches = [
        make_change_feed_df(spark, [change(n, "add", "2025-01-01") for n in (0, i)])
        for i in range(5)
    ]
    for batch_id, batch_df in enumerate(batches):
        job.apply(job.select(batch_df), batch_id)
    files_before = list_data_files(root)
    assert job.compact() == [] and len(list_data_files(root)) < len(files_before)
    job.apply(job.select(batches[4]), 4)
    job.apply(job.select(batches[2]), 5)
    assert collect_sorted_rows(job.read(), "adds") == [(5,)]


def test_small_batch_prunes_fleet_buckets_and_avoids_rewrites(
    spark, root, deliver, written_plans
):
    job = LiveFleetCounts(spark, root)
    job.seed(make_extract_df(spark, [vehicle(vehicle_id=str(n)) for n in range(5000)]))
    seed_files = list_data_files(root)
    written_plans.clear()
    county_updates = [
        change(n, "update", "2025-01-01", vehicle_id=str(n), county="Birch")
        for n in range(10)
    ]
    assert collect_sorted_rows(deliver(job, county_updates), "vehicles") == [
        (10,),
        (4990,),
    ]
    assert count_rows_written(root, since=seed_files) == 10 + 2
    (fleet_scan,) = (plan for plan in written_plans if "vehicles/base" in plan)
    assert (
        "PushedFilters: [In(bucket" in fleet_scan and "SortMergeJoin" not in fleet_scan
    )


def test_star_surrogate_keys_stay_contiguous_and_stable_after_crash(
    spark, dirty_dir, root, deliver
):
    first_df, second_df = make_out_of_order_deliveries(
        Registry(spark, dirty_dir).changes()
    )
    with pytest.raises(StreamingQueryException, match="made up"):
        deliver(crash_before_commit(StarUpdater(spark, root)), first_df)
    job = StarUpdater(spark, root)
    rows_before_restart = set(collect_sorted_rows(job.read()))
    final_df = deliver(job, second_df)

    assert rows_before_restart and rows_before_restart < set(
        collect_sorted_rows(final_df)
    )
    assert_matches_sql(
        final_df.drop(*CHANGE_STAR.id_columns),
        dirty_dir,
        f"""SELECT change_id, vin_number, vehicle_id, {KEY_COLUMNS} FROM {DISTINCT_CHANGES}
            WHERE change_kind <> 'remove' AND {all_not_null(KEY_COLUMNS)}""",
    )
    for dimension, dimension_df in job.star.read().members.items():
        natural_keys = set(collect_sorted_rows(final_df, *dimension.columns))
        assert collect_sorted_rows(dimension_df, *dimension.columns) == sorted(
            natural_keys
        )
        assert collect_sorted_rows(dimension_df, dimension.id_column) == [
            (n + 1,) for n in range(len(natural_keys))
        ]


def test_fleet_counts_update_after_each_batch(spark, root, deliver):
    job = LiveFleetCounts(spark, root)
    job.seed(
        make_extract_df(
            spark, [vehicle(), vehicle(county="Birch"), vehicle(vehicle_id="2")]
        )
    )
    assert collect_sorted_rows(job.read()) == [("XA", "Alder", 2), ("XA", "Birch", 1)]
    after_update_df = deliver(job, [change(2, "update", "2025-02-01", county=None)])
    assert collect_sorted_rows(after_update_df) == [("XA", None, 1), ("XA", "Alder", 1)]
    stale_update = change(1, "update", "2025-01-01", county="Cedar")
    after_removal_df = deliver(
        job, [stale_update, change(3, "remove", "2025-03-01", vehicle_id="2")]
    )
    assert collect_sorted_rows(after_removal_df) == [("XA", None, 1)]


def test_fleet_counts_reject_seeding_after_unseeded_start(spark, root, deliver):
    job = LiveFleetCounts(spark, root)
    assert collect_sorted_rows(deliver(job, [change(1, "add", "2025-01-01")])) == [
        ("XA", "Alder", 1)
    ]
    with pytest.raises(RuntimeError, match="without an extract"):
        job.seed(make_extract_df(spark, [vehicle()]))


def test_late_arriving_add_replaces_reregistration_match(spark, root, deliver):
    job = Reregistrations(spark, root)
    initial_changes = [
        change(1, "remove", "2025-01-01"),
        change(2, "add", "2025-01-01"),
        change(3, "add", "2025-01-31", county="Birch"),
        change(4, "remove", "2025-03-01"),
        change(5, "add", "2025-03-31T00:00:01"),
    ]
    columns = ("remove_change_id", "add_change_id", "moved")
    assert collect_sorted_rows(deliver(job, initial_changes), *columns) == [
        (1, 3, True)
    ]
    assert collect_sorted_rows(
        deliver(job, [change(6, "add", "2025-01-02")]), *columns
    ) == [(1, 6, False)]


def test_changes_are_routed_exactly_once_regardless_of_batching(spark, root, deliver):
    january_change = change(1, "add", "2025-01-31")
    at_cutoff = change(2, "add", "2025-01-24", "2025-02-01")
    before_cutoff = change(3, "add", "2025-01-23T23:59:59", "2025-02-02")
    out_of_order_in_delivery = change(5, "add", "2025-01-25", "2025-02-28")
    published_in_march = change(6, "add", "2025-02-01", "2025-03-01")
    first_batch = [
        january_change,
        at_cutoff,
        before_cutoff,
        before_cutoff,
        change(4, "add", "2025-02-20"),
    ]
    with pytest.raises(StreamingQueryException, match="made up"):
        deliver(crash_before_commit(LateChangeRouter(spark, root)), first_batch)
    job = LateChangeRouter(spark, root)
    late_df = deliver(
        job, [at_cutoff, before_cutoff, out_of_order_in_delivery, published_in_march]
    )

    assert collect_sorted_rows(late_df, "change_id", "cutoff") == [
        (3, datetime(2025, 1, 24)),
        (6, datetime(2025, 2, 13)),
    ]
    assert collect_sorted_rows(job.on_time.read(), "change_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]


def test_feed_file_with_old_modification_time_is_processed(
    spark, root, deliver, tmp_path
):
    job = LatestState(spark, root)
    deliver(job, [change(1, "add", "2025-01-01")])
    delayed_dir = tmp_path / "landing/delayed"
    make_change_feed_df(spark, [change(2, "remove", "2025-01-02")]).write.parquet(
        str(delayed_dir)
    )
    for file in list_data_files(delayed_dir):
        os.utime(file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    assert collect_sorted_rows(deliver(job, []), "change_id", "is_active") == [
        (2, False)
    ]


def test_landed_files_are_ingested_exactly_once_across_restarts(spark, root, tmp_path):
    def ingest():
        job = LandingIngest(spark, root, EXTRACT_SCHEMA)
        job.start(f"{tmp_path}/landing", availableNow=True).awaitTermination()
        return collect_sorted_rows(job.read(), "file_name", "postal_code")

    write_csv(tmp_path / "landing/a.csv", [vehicle()] * 2)
    assert ingest() == [("a.csv", 10001)] * 2
    backdated_file = write_csv(
        tmp_path / "landing/later/b 1%.csv", [vehicle(postal_code="?")]
    )
    os.utime(backdated_file, (OLD_TIMESTAMP, OLD_TIMESTAMP))
    assert (
        ingest() == ingest() == [("a.csv", 10001), ("a.csv", 10001), ("b 1%.csv", None)]
    )
