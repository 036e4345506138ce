"""Generate a small, fully synthetic test registry that is far dirtier than a real one.

Columns have low cardinality, so ties, duplicates and nulls are common. The data is also skewed: a
third of the extract duplicates one row, and a third of the changes belong to one vehicle.
"""

import csv
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.registry import (
    CHANGE_FEED_SCHEMA,
    EXTRACT_SCHEMA,
    GRID_REPORTS_SCHEMA,
    STAGED_DIMENSIONS,
    STAGED_FACT,
    VEHICLE_FACT_SCHEMA,
    dimension_schema,
)
from tests.support import format_csv_line

USUAL = {
    "vin_number": ["0AAA", "0AAB", "0BBB", "0CCC"],
    "county": ["Alder", "Birch"],
    "city": ["Brook", "Brooks", "Crooks", "Dale, Old Town"],
    "state": ["XA", "XB"],
    "postal_code": [501, 10001],
    "model_year": [2019, 2020, 2021, 2023, 2024],
    "make": ["VOLTA", "AMPÈRE", "OHM"],
    "model": ["ONE", "TWO", "THREE"],
    "vehicle_type": ["BEV", "PHEV"],
    "cafv_eligibility": ["Eligible", "Not eligible, short range", "Unknown"],
    "electric_range": [0, 21, 200, 215],
    "base_msrp": [0, 30000, 45001],
    "legislative_district": ["7", "12"],
    "vehicle_id": [str(number) for number in range(70)],
    "vehicle_location": [
        f"POINT ({x / 20} {y / 20})" for x in range(-2, 3) for y in range(-2, 3)
    ],
    "electric_utility": [
        "NORTH",
        "NORTH|SOUTH",
        "south || East",
        "WEST, LTD",
        "HILL|VALE|FEN",
    ],
    "census_tract_2020": [70001000000, 70001000001, 70001000002],
}
DIRTY_TEXT = [
    None,
    None,
    "",
    " ",
    "N/A",
    "NULL",
    "a\u00a0 b\t",
    "e\u0301",
    "\uff5e",
    "\U0001f697",
]
DIRTY_NUMBERS = [None, None, 0, -1, 9999, 2**31 - 1, -(2**31)]
DIRTY_VALUES_BY_COLUMN = {
    "city": [" brook", "Brok", "Br\U0001f697ok", "rook", "Borok", "remark " * 60],
    "vehicle_type": ["bev", " PHEV\t"],
    "legislative_district": [
        "07",
        " 7 ",
        "+7",
        "-7",
        "7.0",
        "7\t",
        "12A",
        "٧",
        "9" * 19,
    ],
    "vehicle_location": [
        "POINT (0 0)",
        "POINT (-0.0 0.00)",
        "POINT (180 10)",
        "POINT (-179.99 10)",
        "POINT (20 90)",
        "POINT (-160 89.95)",
        "POINT (10 91)",
        "POINT (1e1 5)",
        "point (1 1)",
        "POINT (1 1) ",
    ],
    "electric_utility": [
        "|",
        " | north |NORTH",
        "FEN|MOOR",
        "MOOR|HILL|HEATH|DUNE",
        "EAST\t|WEST",
    ],
}
DIRTY_NUMERIC_STRINGS = [
    "215 mi",
    "2021.0",
    "7.0001E+10",
    " 5",
    "+5",
    "007",
    "9" * 12,
    "٣",
    "-",
]


def write_registry(output_dir, keep_rows=True):
    """Write all tables (schemas only if ``keep_rows`` is false) and return the directory."""
    for name, table in _generate_tables(Random(7)).items():
        pq.write_table(
            table if keep_rows else table[:0], output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng):
    prior = [_generate_vehicle(rng) for _ in range(110)]
    unchanged = [row for row in prior if rng.random() < 0.6]
    updated = [{**row, "county": "Cedar"} for row in rng.sample(prior, 15)]
    latest = unchanged + updated + [_generate_vehicle(rng) for _ in range(90)]
    latest += [_generate_vehicle(rng, dirt=0)] * (len(latest) // 2)
    rng.shuffle(latest)
    return {
        "registrations": _table(latest, EXTRACT_SCHEMA),
        "registrations_prior": _table(prior + prior[:10], EXTRACT_SCHEMA),
        "registration_changes": _table(_generate_changes(rng), CHANGE_FEED_SCHEMA),
        "extract_lines": _generate_delivery(rng),
        **_generate_staged_star(rng, prior),
        **_generate_order_tables(rng),
        "grid_intensity": _table(
            [_generate_grid_report(rng, n) for n in range(30)], GRID_REPORTS_SCHEMA
        ),
    }


def _table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _generate_vehicle(rng, dirt=0.12):
    def sample_value(column):
        if rng.random() >= dirt:
            return rng.choice(USUAL[column])
        if column in DIRTY_VALUES_BY_COLUMN and rng.random() < 0.7:
            return rng.choice(DIRTY_VALUES_BY_COLUMN[column])
        return rng.choice(
            DIRTY_TEXT if isinstance(USUAL[column][0], str) else DIRTY_NUMBERS
        )

    return {column: sample_value(column) for column in USUAL}


def _generate_changes(rng):
    """Generate change events at 02:30, which on one day is in the test time zone's DST gap."""
    changes = []
    for change_id in rng.sample(range(-20, 1000), 300):
        changed_at = datetime(2025, 3, 9, 2, 30) + timedelta(
            days=rng.randrange(-6, 50, 2)
        )
        delay = timedelta(days=rng.choice([0, 0, 0, -1, 7, 8, 30]))
        row = _generate_vehicle(rng) | (
            {"vehicle_id": "0"} if rng.random() < 1 / 3 else {}
        )
        kind = rng.choice(["add", "add", "update", "remove", "remove", "recall"])
        timestamps = {"changed_at": changed_at, "published_at": changed_at + delay}
        changes.append(
            {"change_id": change_id, "change_kind": kind, **timestamps, **row}
        )
    return changes + rng.choices(changes, k=40)


def _generate_delivery(rng):
    def make_line(columns, error_rate):
        row = _generate_vehicle(rng, dirt=0.05) | {"extra": "x"}
        if rng.random() < error_rate:
            numeric_column = rng.choice(
                ["postal_code", "base_msrp", "census_tract_2020"]
            )
            row[numeric_column] = rng.choice(DIRTY_NUMERIC_STRINGS)
        fields = [row.get(column) for column in columns]
        if rng.random() < error_rate:
            fields = rng.choice(
                [fields[:-1], fields[:3], [*fields, ""], ["#", *fields]]
            )
        return format_csv_line(
            fields, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        )

    def make_lines(columns, count, error_rate=0.0):
        lines = [make_line(columns, error_rate) for _ in range(count)]
        return [*lines, "", "   ", lines[0]]

    names = list(USUAL)
    header = ",".join(names)
    layouts = {
        "reversed.csv": names[::-1],
        "one more.csv": ["extra", *names],
        "one fewer.csv": names[:-1],
        "twice=50%+.csv": ["make", "", *names],
    }
    files = {
        "spoiled.csv": [
            "",
            "  ",
            header,
            *make_lines(names, 90, error_rate=0.25),
            header,
            ",,,",
        ],
        "sound.csv": ["\ufeff" + header.upper(), *make_lines(names, 40)],
        "quoted.csv": [
            format_csv_line(names, quoting=csv.QUOTE_ALL),
            *make_lines(names, 5),
        ],
        "headless.csv": make_lines(names, 5),
        "tabs.csv": [header, *make_lines(names, 2), "\t", " \x01"],
        "tab first.csv": ["\t", header, *make_lines(names, 2)],
        "wide.csv": [header, make_line(names, 0) + "," * 21_000],
        "header only.csv": [header],
        "_blank.csv": ["", " "],
        **{
            name: [",".join(columns), *make_lines(columns, 5)]
            for name, columns in layouts.items()
        },
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rng.shuffle(lines)
    return pa.Table.from_pylist(
        [{"line_id": line_id, **line} for line_id, line in enumerate(lines)]
    )


def _generate_staged_star(rng, vehicles):
    tables, foreign_keys = {}, {}
    for dimension, name in STAGED_DIMENSIONS.items():
        natural_keys = dict.fromkeys(
            tuple(row[column] for column in dimension.columns) for row in vehicles
        )
        dim_ids = rng.sample(range(1, 500), len(natural_keys))
        schema = dimension_schema(dimension)
        dim_rows = [
            dict(zip(schema.names, (*key, dim_id)))
            for key, dim_id in zip(natural_keys, dim_ids)
        ]
        tables[name] = _table(dim_rows, schema)
        foreign_keys[dimension.id_column] = [
            *dim_ids[2:],
            900,
            *[dim_ids[2]] * (len(dim_ids) // 2),
        ]
    fact_rows = [
        _generate_vehicle(rng, dirt=0.3)
        | {"vehicle_id": vehicle_id}
        | {column: rng.choice(choices) for column, choices in foreign_keys.items()}
        for vehicle_id in [*rng.sample(range(-20, 300), 250), 2**16 - 1, 2**16, 2**40]
    ]
    return {**tables, STAGED_FACT: _table(fact_rows, VEHICLE_FACT_SCHEMA)}


def _generate_grid_report(rng, report_id):
    return {
        "report_id": report_id,
        "provider": rng.choice(
            ["NORTH", " north", "SOUTH", "East", "HILL", "IDLE", None]
        ),
        "report_year": rng.choice([2022, 2023, 2024, None]),
        "co2_grams_per_kwh": rng.choice([0, 20, 400, 950, -1, 99999, None]),
    }


def _generate_order_tables(rng):
    def sample_with_nulls(count, *values):
        return [
            None if rng.random() < 0.08 else rng.choice(values) for _ in range(count)
        ]

    order_dates = [datetime(2020, 1, day) for day in (1, 2, 3)]
    columns_by_table = {
        "lineitem": {
            "l_orderkey": rng.choices(range(32), k=150),
            "l_partkey": sample_with_nulls(150, *range(22)),
            "l_suppkey": sample_with_nulls(150, *range(11)),
            "l_linenumber": sample_with_nulls(150, 1, 2),
            "l_quantity": sample_with_nulls(150, 1.0, 2.5),
            "l_extendedprice": sample_with_nulls(150, 9.99),
        },
        "orders": {
            "o_orderkey": range(30),
            "o_custkey": sample_with_nulls(30, *range(9)),
            "o_orderdate": sample_with_nulls(30, *order_dates),
        },
        "part": {
            "p_partkey": range(20),
            "p_brand": sample_with_nulls(20, "A", "a", ""),
            "p_type": sample_with_nulls(20, "TIN", "TIN "),
            "p_size": sample_with_nulls(20, 2, 10),
        },
        "supplier": {
            "s_suppkey": range(10),
            "s_name": sample_with_nulls(10, "One", "Two", "Three"),
        },
    }
    return {name: pa.table(columns) for name, columns in columns_by_table.items()}
