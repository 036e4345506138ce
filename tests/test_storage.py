"""Tests for Parquet tables, scratch directories and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, raise_error
from pyspark.sql.types import LongType, StringType, StructType

from starloom.session import concurrently, create_local_dataframe
from starloom.sources.parquet import (
    is_complete,
    read_table,
    replace_partitions,
    write_table,
)
from starloom.sources.scratch import new_scratch_folder, scratch_scope
from starloom.sources.versioned import AppendTable, Journal, SnapshotTable, UpsertTable
from tests.support import list_data_files, make_extract_df, collect_sorted_rows, vehicle

COUNTS = StructType().add("key", StringType()).add("count", LongType())


@pytest.fixture
def counts(spark):
    return lambda **values: create_local_dataframe(spark, values.items(), COUNTS)


def inject_failure(df):
    return df.where(raise_error(concat(lit("made up for the test: "), "key")).isNull())


def test_write_table_round_trips_and_overwrites_existing_data(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path))
    extract_df = make_extract_df(
        spark, [vehicle(), vehicle(), vehicle(city="", postal_code=None)]
    )
    write_table(extract_df, str(tmp_path))
    stored_df = read_table(spark, str(tmp_path))
    assert stored_df.dtypes == extract_df.dtypes
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(extract_df)


def test_failed_write_is_not_marked_complete(spark, tmp_path, counts):
    with pytest.raises(Exception, match="made up"):
        write_table(inject_failure(counts(a=1).repartition(2)), str(tmp_path))
    assert not is_complete(spark, str(tmp_path))


def test_replace_partitions_leaves_other_partitions_untouched(spark, tmp_path):
    old_rows = [
        vehicle(model_year=year, city="old") for year in (None, 2020, 2024, 2024)
    ]
    write_table(make_extract_df(spark, old_rows), str(tmp_path), ["model_year"])
    files_before = list_data_files(tmp_path / "model_year=2020")
    new_df = make_extract_df(spark, [vehicle(model_year=2024, city="new")])
    stored_df = replace_partitions(new_df, str(tmp_path), ["model_year"])

    assert stored_df.dtypes == new_df.dtypes
    assert collect_sorted_rows(stored_df, "model_year", "city") == [
        (None, "old"),
        (2020, "old"),
        (2024, "new"),
    ]
    assert (
        files_before and list_data_files(tmp_path / "model_year=2020") == files_before
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    def make_scratch_dir(label):
        path = Path(new_scratch_folder(spark, label))
        path.mkdir()
        return path

    unscoped_dir = make_scratch_dir("outside")
    with pytest.raises(KeyError), scratch_scope():
        outer_dir = make_scratch_dir("outer")
        with scratch_scope():
            inner_dirs = concurrently(spark, make_scratch_dir, ["one", "two"]).values()
        assert outer_dir.exists() and not any(path.exists() for path in inner_dirs)
        raise KeyError
    assert unscoped_dir.exists() and not outer_dir.exists()
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_directory_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "spool"
        )


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path, counts):
    table = AppendTable(spark, str(tmp_path), COUNTS)
    assert table.read().isEmpty()
    table.append(counts(a=1), version=0)
    table.append(counts(repeated=1), version=0)
    table.append(counts(cut_short=1), version=1)
    (tmp_path / "v00000001" / "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.append(counts(b=2))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_compaction_preserves_all_rows_even_if_interrupted(
    spark, tmp_path, counts, monkeypatch, partition_by
):
    def crash(*_):
        raise OSError("a failure made up for the test")

    table = AppendTable(spark, str(tmp_path), COUNTS, partition_by)
    for batch_df in (counts(a=1, b=1), counts(a=1), counts(a=2, c=3)):
        table.append(batch_df)
    (tmp_path / "notes.txt").write_text("not the table's own")
    expected = collect_sorted_rows(table.read())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "record", crash)
        table.compact()
    assert collect_sorted_rows(table.read()) == expected

    assert table.compact() == 1 and collect_sorted_rows(table.read()) == expected
    assert table.retire() == [] and collect_sorted_rows(table.read()) == expected
    files = list_data_files(tmp_path)
    assert (
        len(files) == (3 if partition_by else 1) and (tmp_path / "notes.txt").exists()
    )
    assert table.compact() == 0 and list_data_files(tmp_path) == files
    table.append(counts(repeated=1), version=1)
    table.append(counts(d=4))
    assert collect_sorted_rows(table.read()) == [*expected, ("d", 4)]


def test_compaction_uses_target_file_size_and_skips_large_files(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), COUNTS)
    df = spark.range(20_000).select(
        md5(col("id").cast("string")).alias("key"), lit(1).alias("count")
    )
    table.append(df.limit(4000).coalesce(1))
    large_files = list_data_files(tmp_path)
    table.append(df.repartition(40))
    table.compact(target_bytes=100_000)
    table.retire()
    (sizes,) = table.file_sizes().values()
    assert 2 < len(sizes) <= 1 + sum(sizes) // 50_000 and table.read().count() == 24_000
    assert large_files.items() < list_data_files(tmp_path).items()


def test_directories_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path, counts
):
    for i in range(3):
        AppendTable(spark, str(tmp_path), COUNTS).append(counts(a=i))
    files_before = list_data_files(tmp_path)
    table = AppendTable(spark, str(tmp_path), COUNTS)
    table.compact(keep_latest=True)
    assert table.retire() == [f"{tmp_path}/v00000000", f"{tmp_path}/v00000001"]
    assert files_before.items() < list_data_files(tmp_path).items()
    assert collect_sorted_rows(table.read(before=2)) == [("a", 0), ("a", 1)]
    assert collect_sorted_rows(table.last_append()) == [("a", 2)]


def test_snapshot_can_be_replaced_from_itself_without_affecting_readers(
    spark, tmp_path, counts
):
    table = SnapshotTable(spark, str(tmp_path), COUNTS)
    previous_df = table.replace(counts(a=1))
    table.replace(table.read().withColumn("count", col("count") + 1))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_upsert_results_are_consistent_across_delta_compaction(spark, tmp_path, counts):
    def sum_counts_by_key(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    table = UpsertTable(spark, str(tmp_path), COUNTS, sum_counts_by_key, max_deltas=2)
    table.upsert(counts(**{f"key {i}": i for i in range(2000)}), 0)
    for version in (1, 2, 2, 3, 4):
        table.upsert(counts(a=1), version)
        assert collect_sorted_rows(table.read().where("key = 'a'")) == [("a", version)]
    assert table.read().count() == 2001
    assert sorted(base.name for base in (tmp_path / "base").iterdir()) == [
        "v00000000",
        "v00000003",
    ]


def test_journal_keeps_first_entry_per_sequence_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == {}
    journal.record({"step": "first"})
    journal.record({"step": "second"})
    journal.record({"step": "second again"}, number=1)
    assert (journal.latest(), journal.latest(before=1)) == (
        {"step": "second"},
        {"step": "first"},
    )
