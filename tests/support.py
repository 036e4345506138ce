"""Helpers for building test inputs and comparing results. All vehicles, places and names are synthetic."""

import contextlib
import csv
import io
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from starloom.registry import CHANGE_FEED_SCHEMA, EXTRACT_SCHEMA
from starloom.session import create_local_dataframe

VEHICLE = {
    "vin_number": "0AAA000001",
    "county": "Alder",
    "city": "Brook",
    "state": "XA",
    "postal_code": 10001,
    "model_year": 2021,
    "make": "VOLTA",
    "model": "ONE",
    "vehicle_type": "BEV",
    "cafv_eligibility": "Eligible",
    "electric_range": 200,
    "base_msrp": 30000,
    "legislative_district": "7",
    "vehicle_id": "1",
    "vehicle_location": "POINT (10.5 20.5)",
    "electric_utility": "NORTH POWER",
    "census_tract_2020": 70001000001,
}

# Map DuckDB types to Spark types. DuckDB widens all integer sums to 128 bits (HUGEINT).
SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "HUGEINT": "bigint",
    "TIMESTAMP": "timestamp_ntz",
}


class CollectedFrame:
    """Snapshot of a DataFrame's schema and rows for later comparison."""

    def __init__(self, df):
        self.dtypes, self._rows = df.dtypes, df.collect()

    def collect(self):
        return self._rows


def vehicle(**overrides):
    return {**VEHICLE, **overrides}


def change(change_id, change_kind, changed_at, published_at=None, **overrides):
    return {
        "change_id": change_id,
        "change_kind": change_kind,
        "changed_at": datetime.fromisoformat(changed_at),
        "published_at": datetime.fromisoformat(published_at or changed_at),
        **vehicle(**overrides),
    }


def make_extract_df(spark, vehicles):
    return create_local_dataframe(
        spark, [tuple(row.values()) for row in vehicles], EXTRACT_SCHEMA
    )


def make_change_feed_df(spark, changes):
    return create_local_dataframe(
        spark, [tuple(row.values()) for row in changes], CHANGE_FEED_SCHEMA
    )


def format_csv_line(values, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", **dialect).writerow(values)
    return buffer.getvalue()


def write_csv(path, records, header=tuple(VEHICLE)):
    """Write vehicle dicts or raw lines to a CSV file and return its path."""
    lines = [
        row if isinstance(row, str) else format_csv_line(row.values())
        for row in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join([format_csv_line(header), *lines]) + "\n", encoding="utf-8"
    )
    return str(path)


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    return sort_rows(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir``.

    Return the columns as (name, Spark type) pairs, along with the result rows.
    """
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        dtypes = [
            SPARK_TYPES.get(dtype, dtype.lower()) for dtype in map(str, result.types)
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.dtypes == columns
    actual = [tuple(row) for row in df.collect()]
    if Counter(actual) == Counter(expected):
        return

    def get_sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    def to_approx_row(row):
        return tuple(
            pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v for v in row
        )

    assert sorted(actual, key=get_sort_key) == list(
        map(to_approx_row, sorted(expected, key=get_sort_key))
    )


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the query plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def get_max_partition_share(df, partition_key=None):
    """Return the fraction of rows in the largest partition.

    If ``partition_key`` is given, group rows by its value instead of by Spark partition ID.
    """
    keys_df = df.select(
        spark_partition_id() if partition_key is None else partition_key
    )
    row_counts = Counter(value for (value,) in keys_df.collect())
    return max(row_counts.values()) / row_counts.total()


def list_data_files(directory):
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }


def count_rows_written(directory, since):
    """Count rows in Parquet files added under ``directory`` since a ``list_data_files`` snapshot."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in list_data_files(directory).keys() - since
    )
