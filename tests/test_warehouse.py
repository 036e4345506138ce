import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.registry import BIGINT, TEXT, schema_of
from starloom.session import create_local_dataframe
from starloom.sources.scratch import scratch_scope
from starloom.sources.stage import Stage
from starloom.warehouse.catalog import TableSpec, Warehouse
from starloom.warehouse.loading import (
    ERROR_MODES,
    load,
    load_or_abort,
    load_table,
    load_with_rejects,
)
from starloom.warehouse.matching import match_columns, detect_schema_drift
from tests.support import list_data_files, collect_sorted_rows

PARTS = TableSpec(
    "parts", schema_of(key=BIGINT, size=BIGINT, note=TEXT), primary_key="key"
)
SIZES = {
    "07": 7,
    " -7 ": -7,
    None: None,
    "": None,
    "7.0": None,
    "7\t": None,
    "9" * 19: None,
}


@pytest.fixture
def warehouse(spark):
    with scratch_scope():
        yield Warehouse.in_scratch(spark)


@pytest.fixture
def stage(tmp_path):
    """Return a helper that stages a Parquet file with the given columns and returns the stage."""

    def add_file(**columns):
        special_char_filename = f"part [{len(list_data_files(tmp_path))}] 50%.parquet"
        pq.write_table(pa.table(columns), tmp_path / special_char_filename)
        return Stage(str(tmp_path))

    return add_file


def test_columns_match_by_name_ignoring_case_and_position(warehouse, stage, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the load")
    pq.write_table(pa.table({"key": [2]}), tmp_path / "old.parquet.bak")
    loaded_df = load_table(warehouse, PARTS, stage(extra=["x"], SIZE=["5"], Key=[1]))
    assert loaded_df.schema == PARTS.schema
    assert collect_sorted_rows(loaded_df) == [(1, 5, None)]


def test_loads_files_with_different_columns(warehouse, stage):
    stage(key=[1], size=[5])
    loaded_df = load_table(warehouse, PARTS, stage(NOTE=["n"], KEY=[2]))
    assert collect_sorted_rows(loaded_df) == [(1, 5, None), (2, None, "n")]


def test_loads_files_with_different_column_types(warehouse, stage):
    stage(key=[1], size=pa.array([5], pa.int32()), note=[12])
    loaded_df = load_with_rejects(
        warehouse, PARTS, stage(key=[2, 3], SIZE=["6", "six"])
    )
    assert collect_sorted_rows(loaded_df) == [(1, 5, "12"), (2, 6, None)]
    assert collect_sorted_rows(
        warehouse.table("parts_rejects"), "key", "failing_value"
    ) == [(3, "six")]


def test_only_valid_integer_strings_cast_to_bigint(warehouse, stage):
    loaded_df = load_table(warehouse, PARTS, stage(note=list(SIZES), size=list(SIZES)))
    assert dict(collect_sorted_rows(loaded_df, "note", "size")) == SIZES


def test_rejected_rows_preserve_staged_values(warehouse, stage):
    source_stage = stage(key=[1, 2, 3], width=["4", None, "4A"], extra=["a", "b", "c"])
    loaded_df = load_with_rejects(
        warehouse, PARTS, source_stage, renames={"Width": "size"}
    )
    assert collect_sorted_rows(loaded_df) == [(1, 4, None), (2, None, None)]
    assert collect_sorted_rows(warehouse.table("parts_rejects")) == [
        (3, "4A", "c", "size", "4A")
    ]


def test_aborted_load_leaves_table_empty(warehouse, stage):
    report_df = load_or_abort(
        warehouse, PARTS, stage(key=[1, 1, None], size=["1", "2", None])
    )
    assert collect_sorted_rows(report_df) == [("parts", 3, 0, "loaded", 3, None)]
    report_df = load_or_abort(warehouse, PARTS, stage(key=[2, 3], size=["x", "X"]))
    assert collect_sorted_rows(report_df) == [("parts", 5, 2, "aborted", 0, "X")]
    assert warehouse.table("parts").schema == PARTS.schema
    assert warehouse.table("parts").isEmpty()


def test_reload_overwrites_table_unless_appending(warehouse, stage):
    source_stage = stage(key=[1])
    load_table(warehouse, TableSpec("parts", schema_of(key=TEXT)), source_stage)
    assert collect_sorted_rows(load_table(warehouse, PARTS, source_stage)) == [
        (1, None, None)
    ]
    assert load_table(warehouse, PARTS, stage(key=[1]), append=True).count() == 2


@pytest.mark.parametrize("on_error", ERROR_MODES)
def test_append_loads_only_new_files_in_every_error_mode(warehouse, stage, on_error):
    def append(source_stage):
        report = load(warehouse, PARTS, source_stage, on_error, append=True)
        return (
            report.status,
            report.rows_failing,
            collect_sorted_rows(warehouse.table("parts"), "key"),
        )

    initial_stage = stage(key=[1], size=["1"])
    load(warehouse, PARTS, initial_stage, on_error)
    files_before = list_data_files(warehouse.location.removeprefix("file:"))
    assert append(initial_stage) == ("skipped", 0, [(1,)])
    assert append(stage(key=[2], size=["2"])) == ("loaded", 0, [(1,), (2,)])
    assert (
        append(stage(key=[3, 4], size=[3.0, 7.9]))
        == {
            "null": ("loaded", 1, [(1,), (2,), (3,), (4,)]),
            "reject": ("loaded", 1, [(1,), (2,), (3,)]),
            "abort": ("aborted", 1, [(1,), (2,)]),
        }[on_error]
    )
    assert (
        files_before.items()
        < list_data_files(warehouse.location.removeprefix("file:")).items()
    )


def test_interrupted_append_adds_no_rows_and_can_be_retried(
    warehouse, stage, monkeypatch
):
    def crash(*_):
        raise OSError("a failure made up for the test")

    source_stage = stage(key=[1])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("starloom.warehouse.catalog.move", crash)
        load(warehouse, PARTS, source_stage, append=True)
    assert warehouse.table("parts").isEmpty()
    assert load_table(warehouse, PARTS, source_stage, append=True).count() == 1


def test_recreate_resets_table_rows_and_load_history(spark, warehouse, stage, tmp_path):
    load_table(warehouse, PARTS, first_stage := stage(key=[1]))
    spark.range(1).write.saveAsTable(
        f"{warehouse.database}.foreign", path=f"{tmp_path}-foreign"
    )
    warehouse.recreate()
    spark.range(2, 3).toDF("key").write.parquet(second_path := f"{tmp_path}-second")
    assert collect_sorted_rows(
        load_table(warehouse, PARTS, Stage(second_path), append=True), "key"
    ) == [(2,)]
    assert collect_sorted_rows(
        load_table(warehouse, PARTS, first_stage, append=True), "key"
    ) == [(1,), (2,)]
    assert warehouse.table("foreign").count() == 1


def test_lossy_numeric_casts_fail_and_load_as_null(warehouse, stage):
    source_stage = stage(size=[7.0, 7.9, float("nan"), 1e30])
    assert load(warehouse, PARTS, source_stage).rows_failing == 3
    assert collect_sorted_rows(warehouse.table("parts"), "size") == [(None,)] * 3 + [
        (7,)
    ]


def test_empty_stage_creates_empty_table(warehouse, tmp_path):
    loaded_df = load_table(warehouse, PARTS, Stage(str(tmp_path)))
    assert loaded_df.schema == PARTS.schema and loaded_df.isEmpty()


def test_missing_stage_fails_without_modifying_table(warehouse, stage, tmp_path):
    load_table(warehouse, PARTS, stage(key=[1]))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_table(warehouse, PARTS, Stage(f"{tmp_path}/mistyped"))
    assert warehouse.table("parts").count() == 1


def test_stage_supports_json_format(warehouse, tmp_path):
    (tmp_path / "parts.json").write_text('{"KEY": 1, "size": "2"}\n')
    loaded_df = load_table(warehouse, PARTS, Stage(str(tmp_path), "json", "*.json"))
    assert collect_sorted_rows(loaded_df) == [(1, 2, None)]


def test_catalog_records_primary_key(spark, warehouse, stage):
    load_table(warehouse, PARTS, stage(key=[1]))
    properties_df = spark.sql(f"SHOW TBLPROPERTIES {warehouse.database}.parts")
    assert dict(collect_sorted_rows(properties_df))["primary_key"] == "key"


def test_recreate_drops_tables_but_preserves_data_files(spark, stage, tmp_path_factory):
    location = tmp_path_factory.mktemp("it's a warehouse")
    warehouse = Warehouse(spark, "recreated", str(location))
    load_table(warehouse, PARTS, stage(key=[1]))
    files_before = list_data_files(location)
    warehouse.recreate()
    assert not spark.catalog.tableExists("recreated.parts")
    assert files_before and list_data_files(location) == files_before


def test_scratch_database_is_dropped_on_scope_exit(spark):
    with scratch_scope():
        database = Warehouse.in_scratch(spark).database
        assert spark.catalog.databaseExists(database)
    assert not spark.catalog.databaseExists(database)


def test_match_columns_rejects_ambiguous_names_and_undeclared_rename_targets(spark):
    with pytest.raises(ValueError, match="case only"):
        match_columns(schema_of(key=TEXT, KEY=TEXT), PARTS.schema)
    with pytest.raises(ValueError, match="undeclared"):
        match_columns(PARTS.schema, PARTS.schema, {"size": "width"})


def test_schema_drift_counts_values_lost_on_load(spark):
    staged_df = create_local_dataframe(
        spark, [(1, "2", 3), (2, "", None)], "KEY bigint, size string, extra int"
    )
    assert collect_sorted_rows(detect_schema_drift(staged_df, PARTS.schema)) == [
        ("extra", "int", None, "not_declared", 1, 1),
        ("key", "bigint", "bigint", "same", 2, 0),
        ("note", None, "string", "not_staged", 0, 0),
        ("size", "string", "bigint", "converted", 2, 1),
    ]
