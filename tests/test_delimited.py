"""Reading CSV. The broken lines here are made up for the tests."""

import csv
import gzip
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import IntegerType, StringType, StructType

from starloom.functions.delimited import split_fields
from starloom.ingest.headers import check_headers, read_by_header
from starloom.ingest.records import (
    accept_valid_files,
    land_records,
    quarantine_bad_records,
)
from starloom.registry import ARCHIVED_LINES_SCHEMA
from starloom.session import create_local_dataframe
from starloom.sources.delimited import inspect_records, read_delimited, read_headers
from starloom.sources.line_archive import restore_files
from tests.support import (
    format_csv_line,
    sort_rows,
    get_query_plan,
    collect_sorted_rows,
)

SCHEMA = (
    StructType()
    .add("key", StringType())
    .add("zone", StringType())
    .add("zip", IntegerType())
)
HEADER = "key,zone,zip"
MIXED_VALIDITY_LINES = [HEADER, "1,a,2", "2,b,x", "3,c,4,", "4"]


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes lists of lines as CSV files and returns their directory."""

    def write_files(**files):
        input_dir = tmp_path / "delivery"
        for name, lines in files.items():
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / f"{name}.csv").write_text(
                "\n".join(lines) + "\n", encoding="utf-8"
            )
        return str(input_dir)

    return write_files


def test_keeps_all_records_and_nulls_unparseable_fields(spark, deliver):
    expected = {
        '1,"x, y",00501': ("1", "x, y", 501),
        "2, sp ,bad": ("2", " sp ", None),
        "3,,": ("3", None, None),
        "4,q": ("4", "q", None),
        "5,NULL,+7,extra": ("5", "NULL", 7),
        '6,"",2147483648': ("6", None, None),
        "7,N/A, 5": ("7", "N/A", None),
        "8,#,\N{ARABIC-INDIC DIGIT THREE}": ("8", "#", None),
        '9,"say ""hi""",1.0': ("9", 'say "hi"', None),
    }
    input_dir = deliver(a=["", "  ", "Any,Names,At all", *expected, "", "   "])
    assert collect_sorted_rows(read_delimited(spark, input_dir, SCHEMA)) == list(
        expected.values()
    )
    inspected_df = inspect_records(spark, input_dir, SCHEMA)
    assert collect_sorted_rows(inspected_df, *SCHEMA.names) == list(expected.values())


def test_headerless_file_keeps_first_line(spark, deliver):
    records_df = read_delimited(spark, deliver(a=["1,a,2"]), SCHEMA, header=False)
    assert collect_sorted_rows(records_df) == [("1", "a", 2)]


def test_reads_gzip_file_with_crlf_line_endings(spark, tmp_path):
    path = tmp_path / "a.csv.gz"
    path.write_bytes(gzip.compress(b"key,zone,zip\r\n1,a,2\r\n"))
    records_df = read_delimited(
        spark, str(path), SCHEMA, bad_records="fail", check_header=True
    )
    assert collect_sorted_rows(records_df) == [("1", "a", 2)]


def test_large_file_is_split_across_partitions_with_single_header(
    spark, deliver, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    input_dir = deliver(a=[HEADER, *(f"k,z,{number}" for number in range(1000))])
    for mode in ("null", "fail"):
        records_df = read_delimited(spark, input_dir, SCHEMA, bad_records=mode)
        assert records_df.select(spark_partition_id()).distinct().count() > 5
        assert collect_sorted_rows(records_df, "zip") == [
            (number,) for number in range(1000)
        ]
    assert collect_sorted_rows(
        read_headers(spark, input_dir), "file_name", "header"
    ) == [("a.csv", SCHEMA.names)]


def test_drop_mode_drops_bad_records_regardless_of_column_pruning(spark, deliver):
    records_df = read_delimited(
        spark, deliver(a=MIXED_VALIDITY_LINES), SCHEMA, bad_records="drop"
    )
    assert collect_sorted_rows(records_df, "key") == [("1",)]
    assert records_df.count() == 1


def test_fail_mode_raises_on_bad_record(spark, deliver):
    records_df = read_delimited(
        spark, deliver(a=MIXED_VALIDITY_LINES), SCHEMA, bad_records="fail"
    )
    with pytest.raises(Exception, match="bad_number: a.csv: 2,b,x"):
        records_df.count()


def test_header_check_raises_on_mismatch(spark, deliver):
    input_dir = deliver(a=[HEADER], b=["zone,key,zip"])
    with pytest.raises(ValueError, match="b.csv"):
        read_delimited(spark, input_dir, SCHEMA, check_header=True)


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(6)
    records = [
        ["".join(rng.choices('a, "', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(300)
    ]
    quoting_modes = (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
    lines = [
        (format_csv_line(fields, quoting=rng.choice(quoting_modes)),)
        for fields in records
    ]
    split_df = create_local_dataframe(spark, lines, "line string").select(
        split_fields(col("line"))
    )
    assert [fields for (fields,) in split_df.collect()] == records


def test_land_records_returns_record_count(spark, deliver, tmp_path):
    _, count = land_records(
        spark,
        deliver(a=MIXED_VALIDITY_LINES, b=[HEADER]),
        SCHEMA,
        f"{tmp_path}/records",
    )
    assert count == 4


def test_each_record_is_either_stored_or_quarantined(spark, deliver, tmp_path):
    quarantine_bad_records(
        spark, deliver(a=MIXED_VALIDITY_LINES), SCHEMA, f"{tmp_path}/out"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/records")) == [
        ("1", "a", 2)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("file_path")
    ) == [
        ("a.csv", "2,b,x", "bad_number", "zip"),
        ("a.csv", "3,c,4,", "too_many_fields", None),
        ("a.csv", "4", "too_few_fields", None),
    ]


def test_file_with_any_bad_record_is_rejected(spark, deliver, tmp_path):
    input_dir = deliver(a=MIXED_VALIDITY_LINES, b=[HEADER, "5,,", "5,,"])
    result = accept_valid_files(spark, input_dir, SCHEMA, f"{tmp_path}/out")
    assert collect_sorted_rows(result.accepted) == [("b.csv", "5", None, None)] * 2
    assert collect_sorted_rows(result.rejected) == [
        ("a.csv", f"file:{input_dir}/a.csv", 3)
    ]


def test_headers_are_validated_against_schema(spark, deliver):
    input_dir = deliver(
        a=["", '\N{ZERO WIDTH NO-BREAK SPACE}"KEY",Zone,zip'],
        b=["key,zip,zone"],
        c=["key,zone,zip,"],
        d=["key, zone"],
        e=[" "],
    )
    assert collect_sorted_rows(
        check_headers(spark, input_dir, SCHEMA).drop("file_path")
    ) == [
        ("a.csv", 3, "match", None, "", 0),
        ("b.csv", 3, "reordered", 2, "", 0),
        ("c.csv", 4, "different", 4, "", 1),
        ("d.csv", 2, "different", 2, "zone,zip", 1),
        ("e.csv", 0, "different", 1, "key,zone,zip", 0),
    ]


def test_read_by_header_maps_columns_per_file(spark, deliver, tmp_path):
    input_dir = deliver(
        a=["ZIP,extra,key,key", "1,x,first,second", "2"], b=["no,header", "1,2"]
    )
    result = read_by_header(spark, input_dir, SCHEMA, f"{tmp_path}/left-out")
    assert collect_sorted_rows(result.accepted) == [
        ("a.csv", None, None, 2),
        ("a.csv", "first", None, 1),
    ]
    assert collect_sorted_rows(result.rejected) == [
        ("b.csv", ["no", "header"], f"file:{input_dir}/b.csv")
    ]


def test_archived_files_are_restored_in_parts_with_original_names(spark, tmp_path):
    names = ["plain.csv", "_hidden.csv", "", "a b/c=50%+:\xe9.csv"]
    lines = ["", " ", "", "", HEADER, *(f"k,z,{number}" for number in range(9))]
    archive_rows = [
        (name, line_number, line)
        for name in names
        for line_number, line in enumerate(lines, start=1)
    ]
    restored_dir = tmp_path / "restored"
    restore_files(
        create_local_dataframe(spark, archive_rows[::-1], ARCHIVED_LINES_SCHEMA),
        str(restored_dir),
        lines_per_part=4,
    )

    assert len(list(restored_dir.glob("file_name=plain.csv/*/part-*"))) == 4
    records = collect_sorted_rows(
        inspect_records(spark, str(restored_dir), SCHEMA), "file_name", "zip"
    )
    assert records == sort_rows((name, number) for name in names for number in range(9))
    headers = collect_sorted_rows(
        read_headers(spark, str(restored_dir)), "file_name", "header"
    )
    assert headers == [(name, SCHEMA.names) for name in sorted(names)]


def test_reads_records_with_any_number_of_fields(spark, deliver):
    input_dir = deliver(a=[HEADER, "1,a,2" + "," * 50_000, '2,"b,",3' + ',""' * 50_000])
    assert collect_sorted_rows(read_delimited(spark, input_dir, SCHEMA)) == [
        ("1", "a", 2),
        ("2", "b,", 3),
    ]


def test_line_of_tabs_or_control_characters_is_not_blank(spark, deliver):
    input_dir = deliver(a=[HEADER, "\t", "\x01 "], b=["\t", HEADER])
    assert collect_sorted_rows(read_delimited(spark, input_dir, SCHEMA), "key") == [
        ("\x01 ",),
        ("\t",),
        ("key",),
    ]
    statuses = collect_sorted_rows(
        check_headers(spark, input_dir, SCHEMA), "file_name", "status"
    )
    assert statuses == [("a.csv", "match"), ("b.csv", "different")]


def test_header_is_detected_after_blank_input_splits(spark, deliver, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    files = {
        f"f{blank_count}": [*[""] * blank_count, HEADER, *["k,z,1"] * 30]
        for blank_count in (99, 100, 101, 200)
    }
    assert (
        collect_sorted_rows(read_delimited(spark, deliver(**files), SCHEMA))
        == [("k", "z", 1)] * 120
    )


def test_same_named_files_in_different_directories_are_processed_separately(
    spark, deliver, tmp_path
):
    input_dir = deliver(
        **{"2024/x": [HEADER, "1,a,2"], "2025/x": ["zone,key,zip", "b,2,3", "c"]}
    )
    by_header_df = read_by_header(
        spark, input_dir, SCHEMA, f"{tmp_path}/left-out"
    ).accepted
    assert collect_sorted_rows(by_header_df, "key", "zone") == [
        (None, "c"),
        ("1", "a"),
        ("2", "b"),
    ]
    assert collect_sorted_rows(check_headers(spark, input_dir, SCHEMA), "status") == [
        ("match",),
        ("reordered",),
    ]
    validation_result = accept_valid_files(spark, input_dir, SCHEMA, f"{tmp_path}/out")
    assert collect_sorted_rows(validation_result.accepted) == [("x.csv", "1", "a", 2)]
    with pytest.raises(ValueError, match="2025/x.csv"):
        read_delimited(spark, input_dir, SCHEMA, check_header=True)


def test_read_headers_does_not_read_entire_file(spark, tmp_path):
    lines = "".join(f"{number},a,2\n" for number in range(300_000))
    (tmp_path / "cut off.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{lines}".encode())[:-500]
    )
    assert collect_sorted_rows(read_headers(spark, str(tmp_path)), "header") == [
        (SCHEMA.names,)
    ]


def test_read_headers_falls_back_to_text_scan_for_spark_only_codecs(spark, tmp_path):
    records_df = create_local_dataframe(spark, [("1", "a", 2)], SCHEMA)
    records_df.write.csv(f"{tmp_path}/in", header=True, compression="deflate")
    headers_df = read_headers(spark, f"{tmp_path}/in")
    assert "Scan text" in get_query_plan(headers_df)
    assert collect_sorted_rows(headers_df, "header") == [(SCHEMA.names,)]
