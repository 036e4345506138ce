"""The whole jobs. The broken records here are made up for the tests."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from starloom import build_star_from_csv, flatten, read_star, write_star
from starloom.plans import audited_build, publishing, star_build
from starloom.plans.audited_build import build_audited_star
from starloom.plans.order_lines import ORDER_LINE_STAR
from starloom.plans.publishing import StarPublisher
from starloom.plans.refresh import refresh_warehouse
from starloom.registry import EXTRACT_SCHEMA, VEHICLE_STAR
from starloom.session import create_local_dataframe
from starloom.sources.parquet import write_table
from starloom.warehouse.catalog import Warehouse
from tests.support import (
    VEHICLE,
    list_data_files,
    make_extract_df,
    collect_sorted_rows,
    vehicle,
    write_csv,
)


def crash(*_):
    raise OSError("a failure made up for the test")


def collect_cities(star):
    return [city for (city,) in collect_sorted_rows(flatten(star), "city")]


def test_build_overwrites_four_tables_and_cleans_up_scratch_files(spark, tmp_path):
    output_dir = tmp_path / "star"
    scratch_dir = spark.conf.get("spark.checkpoint.dir")
    write_star(
        make_extract_df(spark, [vehicle(city="Earlier")]), VEHICLE_STAR, str(output_dir)
    )
    records = [vehicle(vin_number="B"), vehicle(vin_number="A", make=None), "C,Alder"]
    files_before = list_data_files(scratch_dir)
    build = build_star_from_csv(
        spark,
        write_csv(tmp_path / "in.csv", records),
        str(output_dir),
        EXTRACT_SCHEMA,
        VEHICLE_STAR,
    )

    assert (build.records_read, build.count_dropped()) == (3, 2)
    assert list_data_files(scratch_dir) == files_before
    assert {path.name for path in output_dir.iterdir() if path.is_dir()} == {
        "vehicletype_details",
        "location_details",
        "electricutility_details",
        "vehicle_details",
    }
    stored_df = flatten(read_star(spark, VEHICLE_STAR, str(output_dir)))
    assert [row.asDict() for row in stored_df.collect()] == [
        vehicle(vin_number="B", vehicle_id=2)
    ]


@pytest.mark.parametrize(
    "renamed", [("vin_number", "VIN"), ("base_msrp", "location_id")]
)
def test_incompatible_source_schema_is_rejected_before_writing(
    spark, tmp_path, renamed
):
    source_df = make_extract_df(spark, [vehicle()]).withColumnRenamed(*renamed)
    with pytest.raises(ValueError, match="the source"):
        write_star(source_df, VEHICLE_STAR, str(tmp_path))
    assert not list_data_files(tmp_path)


def make_order_lines_df(spark, rows):
    columns_ddl = (
        "p_brand string, p_type string, p_size int, o_custkey long, o_orderdate date"
    )
    return create_local_dataframe(
        spark, rows, f"l_orderkey long, {columns_ddl}, s_name string"
    )


def test_small_dimensions_share_a_source_scan(
    spark, tmp_path, monkeypatch, written_plans
):
    # Run sequentially: plans are captured from stdout, which is not thread-safe.
    monkeypatch.setattr(
        star_build, "concurrently", lambda _, func, items: {x: func(x) for x in items}
    )
    order_lines_df = make_order_lines_df(
        spark, [(1, "A", "tin", 5, 7, date(2024, 1, 1), "North")]
    )
    source_df = write_table(order_lines_df, str(tmp_path / "flat"))
    write_star(source_df, ORDER_LINE_STAR, str(tmp_path / "star"))
    scan_plans = "".join(plan for plan in written_plans if "/flat]" in plan)
    assert scan_plans.count("/flat]") == 3
    assert "ReadSchema: struct<o_custkey:bigint,o_orderdate:date>" in scan_plans


def test_shared_scan_preserves_null_members_and_duplicate_rows(
    spark, tmp_path, either_size
):
    order_date = date(2024, 1, 1)
    order_lines = [
        *[(1, "a", "tin", 5, 7, order_date, "North")] * 2,
        (2, "B", "", 5, 3, order_date, ""),
        (3, "B", None, 5, 9, order_date, "East"),
        (4, None, None, None, None, None, None),
    ]
    star = write_star(
        make_order_lines_df(spark, order_lines), ORDER_LINE_STAR, str(tmp_path)
    )
    assert [
        collect_sorted_rows(dimension_df) for dimension_df in star.members.values()
    ] == [
        [(None, None, None, 1), ("B", None, 5, 2), ("B", "", 5, 3), ("a", "tin", 5, 4)],
        [(None, None, 1), (3, order_date, 2), (7, order_date, 3), (9, order_date, 4)],
        [(None, 1), ("", 2), ("East", 3), ("North", 4)],
    ]
    assert collect_sorted_rows(star.fact) == [(1, 4, 3, 4), (1, 4, 3, 4), (2, 3, 2, 2)]


def test_audited_build_accounts_for_every_record(spark, tmp_path):
    write_csv(
        tmp_path / "in/a.csv", [vehicle(), vehicle(), vehicle(city=None), "too,short"]
    )
    write_csv(tmp_path / "in/b.csv", [vehicle()], header=reversed(VEHICLE))
    write_csv(tmp_path / "in/c.csv", [])
    write_csv(tmp_path / "in/later/a.csv", [vehicle()], header=reversed(VEHICLE))
    output_dir = tmp_path / "star"
    audit_df = build_audited_star(
        spark, f"{tmp_path}/in", str(output_dir), EXTRACT_SCHEMA, VEHICLE_STAR
    )

    assert collect_sorted_rows(audit_df.drop("file_path")) == [
        ("a.csv", 1, 1, 0, 0, 0),
        ("a.csv", 4, 0, 1, 1, 2),
        ("b.csv", 1, 1, 0, 0, 0),
        ("c.csv", 0, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/set_aside"), "file_name", "outcome"
    ) == [
        ("a.csv", "malformed"),
        ("a.csv", "null_key"),
        ("a.csv", "wrong_header"),
        ("b.csv", "wrong_header"),
    ]
    report = json.loads((output_dir / "run_report.json").read_text())
    assert (report["status"], report["records"], report["loaded"]) == ("complete", 6, 2)
    assert report["table_rows"] == dict(
        vehicletype=1, location=1, electricutility=1, vehicle=2
    )


def test_failed_audited_build_overwrites_previous_report(spark, tmp_path, monkeypatch):
    report_path = tmp_path / "run_report.json"
    report_path.write_text('{"status": "complete"}')
    monkeypatch.setattr(audited_build, "write_star", crash)
    input_path = write_csv(tmp_path / "in.csv", [vehicle()])
    with pytest.raises(OSError):
        build_audited_star(
            spark, input_path, str(tmp_path), EXTRACT_SCHEMA, VEHICLE_STAR
        )
    assert json.loads(report_path.read_text()) == {"status": "incomplete"}


def test_failed_build_leaves_warehouse_unchanged(spark, tmp_path):
    warehouse = Warehouse.in_scratch(spark)
    output_dir = f"{tmp_path}/star"
    star = refresh_warehouse(
        write_csv(tmp_path / "in.csv", [vehicle()]), output_dir, warehouse
    )
    with pytest.raises(AnalysisException):
        refresh_warehouse(f"{tmp_path}/missing.csv", output_dir, warehouse)
    assert collect_cities(star) == ["Brook"]


def test_previous_run_stays_published_until_restarted_run_completes(
    spark, tmp_path, monkeypatch
):
    publisher = StarPublisher(spark, VEHICLE_STAR, str(tmp_path))
    publisher.refresh(make_extract_df(spark, [vehicle(city="Old")]), "2024")
    extract_df = make_extract_df(spark, [vehicle(city="New"), vehicle(city="Newer")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publishing, "write_fact", crash)
        publisher.refresh(extract_df, "2025")
    assert (publisher.published_run(), collect_cities(publisher.read())) == (
        "2024",
        ["Old"],
    )

    files_before = list_data_files(tmp_path)
    restarted = StarPublisher(spark, VEHICLE_STAR, str(tmp_path))
    assert restarted.refresh(extract_df, "2025")
    assert (restarted.published_run(), collect_cities(restarted.read())) == (
        "2025",
        ["New", "Newer"],
    )
    assert files_before.items() < list_data_files(tmp_path).items()


def test_read_fails_before_first_run_completes(spark, tmp_path):
    publisher = StarPublisher(spark, VEHICLE_STAR, str(tmp_path))
    assert not publisher.refresh(
        make_extract_df(spark, [vehicle()]), "first", stop_after=1
    )
    with pytest.raises(FileNotFoundError):
        publisher.read()


def test_run_id_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="run id"):
        StarPublisher(spark, VEHICLE_STAR, str(tmp_path)).refresh(
            make_extract_df(spark, []), "../up"
        )
