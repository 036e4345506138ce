import pytest

from starloom.cli import main
from tests.support import (
    change,
    make_extract_df,
    make_change_feed_df,
    collect_sorted_rows,
    vehicle,
    write_csv,
)


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    vehicles = [vehicle(), vehicle(legislative_district="At large"), vehicle(city=None)]
    return write_csv(tmp_path_factory.mktemp("input") / "extract.csv", vehicles)


@pytest.fixture(scope="module")
def star(spark, extract, tmp_path_factory):
    star_dir = str(tmp_path_factory.mktemp("star"))
    assert (
        main(["build", extract, star_dir, "--null-keys", "match", "--check-header"])
        == 0
    )
    return star_dir


def test_list_output_matches_documented_queries(capsys, pytestconfig):
    assert main(["list"]) == 0
    assert (
        capsys.readouterr().out
        == (pytestconfig.rootpath / "docs/queries.md").read_text()
    )


def test_report_reads_star_written_by_build(spark, star, tmp_path):
    assert main(["report", "districts", star, "--output", str(tmp_path)]) == 0
    districts_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(districts_df, "district", "vehicles") == [
        (None, 1),
        (7, 2),
    ]


def test_load_can_reject_rows_and_keep_census_tract(spark, star, tmp_path):
    options = ["--on-error", "reject", "--keep-census-tract"]
    assert main(["load", star, "rejecting", str(tmp_path), *options]) == 0
    assert (
        collect_sorted_rows(spark.table("rejecting.vehicles"), "census_tract")
        == [(70001000001,)] * 2
    )
    assert collect_sorted_rows(
        spark.table("rejecting.vehicles_rejects"), "failing_value"
    ) == [("At large",)]


def test_aborted_load_returns_nonzero_exit_code(spark, star, tmp_path):
    assert main(["load", star, "aborting", str(tmp_path), "--on-error", "abort"]) == 1
    assert spark.table("aborting.vehicles").isEmpty()
    assert spark.table("aborting.location").count() == 2


def test_loading_missing_star_leaves_warehouse_unchanged(spark, star, tmp_path):
    assert main(["load", star, "kept", str(tmp_path)]) == 0
    with pytest.raises(FileNotFoundError, match="mistyped"):
        main(["load", f"{star}-mistyped", "kept", str(tmp_path)])
    assert spark.table("kept.vehicles").count() == 3


def test_partially_rebuilt_star_is_rejected(spark, extract, tmp_path, monkeypatch):
    def inject_failure(*_):
        raise OSError("a failure made up for the test")

    star_dir = f"{tmp_path}/star"
    assert main(["build", extract, star_dir]) == 0
    monkeypatch.setattr("starloom.plans.star_build.build_fact", inject_failure)
    with pytest.raises(OSError, match="made up"):
        main(
            ["build", write_csv(tmp_path / "new.csv", [vehicle(city="New")]), star_dir]
        )
    assert main(["check", star_dir]) == 1
    for command in (
        ["load", star_dir, "mixed", f"{tmp_path}/warehouse"],
        ["report", "flat", star_dir],
    ):
        with pytest.raises(FileNotFoundError, match="no complete star"):
            main(command)


def test_refresh_accepts_build_and_load_options(spark, extract, tmp_path):
    options = ["--null-keys", "match", "--on-error", "reject", "--keep-census-tract"]
    assert (
        main(
            [
                "refresh",
                extract,
                f"{tmp_path}/star",
                "fresh",
                f"{tmp_path}/dw",
                *options,
            ]
        )
        == 0
    )
    assert (
        collect_sorted_rows(spark.table("fresh.vehicles"), "census_tract")
        == [(70001000001,)] * 2
    )


def test_appending_repaired_copy_is_idempotent(spark, star, tmp_path):
    assert main(["repair", star, f"{tmp_path}/copy"]) == 0
    append_args = [
        "append",
        f"{tmp_path}/copy/vehicle_details",
        "vehicles",
        "grown",
        f"{tmp_path}/dw",
    ]
    assert [
        main([*append_args, "--on-error", policy])
        for policy in ("abort", "null", "null")
    ] == [1, 0, 0]
    assert spark.table("grown.vehicles").count() == 3


def test_check_passes_published_star_and_fails_on_missing_dimension_rows(
    spark, extract, tmp_path
):
    assert main(["publish", extract, str(tmp_path), "2025-01"]) == 0
    run_dir = f"{tmp_path}/runs/2025-01"
    assert main(["check", run_dir]) == main(["check", str(tmp_path)]) == 0
    assert main(["load", str(tmp_path), "published", f"{tmp_path}-warehouse"]) == 0
    spark.range(0).toDF("location_id").write.parquet(
        f"{run_dir}/location_details", "overwrite"
    )
    assert main(["check", run_dir]) == 1


def test_follow_processes_available_files_and_exits(spark, tmp_path):
    extract_dir, landing_dir, job_dir = (
        f"{tmp_path}/{name}" for name in ("extract", "landing", "job")
    )
    make_extract_df(spark, [vehicle()]).write.parquet(extract_dir)
    make_change_feed_df(
        spark, [change(1, "add", "2025-01-01", vehicle_id="2")]
    ).write.parquet(landing_dir)
    assert (
        main(
            [
                "follow",
                "fleet-counts",
                landing_dir,
                job_dir,
                "--extract",
                extract_dir,
                "--compact",
            ]
        )
        == 0
    )
    assert main(["compact", "fleet-counts", job_dir]) == 0
    assert (
        main(["result", "fleet-counts", job_dir, "--output", f"{tmp_path}/counts"]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/counts")) == [
        ("XA", "Alder", 2)
    ]


def test_compact_merges_archive_and_lists_superseded_paths(spark, tmp_path, capsys):
    landing_dir = f"{tmp_path}/landing"
    job_dir = f"{tmp_path}/job"
    for change_id in range(3):
        make_change_feed_df(
            spark, [change(change_id, "add", "2025-01-01")]
        ).write.parquet(landing_dir, "append")
        assert main(["follow", "archive", landing_dir, job_dir]) == 0
    assert main(["compact", "archive", job_dir, "--file-mb", "1"]) == 0
    assert capsys.readouterr().out.split() == [
        f"{job_dir}/changes/write_id=v0000000{n}" for n in "01"
    ]
    assert main(["result", "archive", job_dir, "--output", f"{tmp_path}/all"]) == 0
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/all"), "change_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_query_output_is_readable_after_scratch_cleanup(spark, dirty_dir, tmp_path):
    assert (
        main(["query", "dim_electric_utility", dirty_dir, "--output", str(tmp_path)])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)))[0] == (None, 1)
