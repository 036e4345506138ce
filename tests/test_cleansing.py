"""Repairs of the extract. The misspellings and broken points here are made up for the tests."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, isnotnull, when, xxhash64

from starloom.cleansing.duplicates import (
    find_conflicting_values,
    deduplicate_by_completeness,
)
from starloom.cleansing.linkage import MATCH_RULES, link_records_without_id
from starloom.cleansing.recovery import impute_natural_keys, repair_points
from starloom.cleansing.spelling import cluster_spellings
from starloom.cleansing.standardizing import standardize_text
from starloom.registry import PLACEHOLDER_IDS, Registry
from starloom.session import create_local_dataframe
from starloom.sources.scratch import get_checkpoint_dir
from tests.support import (
    list_data_files,
    make_extract_df,
    sort_rows,
    collect_sorted_rows,
    vehicle,
)


def test_standardize_text_uppercases_and_collapses_whitespace(spark):
    expected = {
        " old\t\N{NO-BREAK SPACE} town ": "OLD TOWN",
        "stra\xdfe": "STRASSE",
        "e\N{COMBINING ACUTE ACCENT}": "E\N{COMBINING ACUTE ACCENT}",
        "\t": None,
        None: None,
    }
    rows = [(text, text, 1) for text in expected]
    df = create_local_dataframe(spark, rows, "raw string, text string, n int")
    standardized_df = standardize_text(df, ["text", "n"])
    assert standardized_df.dtypes == df.dtypes
    assert dict(collect_sorted_rows(standardized_df, "raw", "text")) == expected


def test_deduplication_keeps_most_complete_row_intact(spark, either_size):
    rows = [("hot", None, 1)] * 30 + [("hot", 2, 9), ("hot", 3, 1), (None, 1, 1)]
    rows += [("cold", 5, None), ("cold", None, 6)]
    deduplicated_df = deduplicate_by_completeness(
        create_local_dataframe(spark, rows, "key string, a int, b int"), "key"
    )
    assert collect_sorted_rows(deduplicated_df) == [
        ("cold", None, 6, 2, 2),
        ("hot", 2, 9, 32, 3),
    ]


def test_conflicting_values_break_ties_by_smallest_value(spark):
    rows = [("k", reading) for reading in "bbaaA"] + [("one", "a"), ("one", None)]
    df = create_local_dataframe(spark, rows, "key string, reading string")
    assert collect_sorted_rows(find_conflicting_values(df, "key", ["reading"])) == [
        ("k", 3, 5, "a", 3)
    ]


def test_spellings_at_edit_distance_one_cluster_transitively_per_county(spark):
    variants = ["BROOK", " brook ", "BROOKS", "CROOKS", "CR\U0001f697OKS"]
    cities = [("A", city) for city in (*variants, "BOROK", " ", None)] + [
        ("B", "BROOKS")
    ]
    df = create_local_dataframe(spark, cities, "county string, city string")
    assert collect_sorted_rows(cluster_spellings(df, "city", ["county"])) == [
        ("A", "BOROK", 1, "BOROK", 1),
        ("A", "BROOK", 2, "BROOK", 4),
        ("A", "BROOKS", 1, "BROOK", 4),
        ("A", "CROOKS", 1, "BROOK", 4),
        ("A", "CR\U0001f697OKS", 1, "BROOK", 4),
        ("B", "BROOKS", 1, "BROOKS", 1),
    ]


def test_long_spellings_are_compared_without_truncation(spark):
    rows = [("X" * 3000 + suffix,) for suffix in ("AA", "AB", "CC")]
    clusters_df = cluster_spellings(
        create_local_dataframe(spark, rows, "city string"), "city", []
    )
    assert collect_sorted_rows(clusters_df, "group_size") == [(1,), (2,), (2,)]


def test_records_without_id_are_linked_only_when_unambiguous(spark):
    def make_tract_vehicles(tract, *ids, **overrides):
        location = {
            "census_tract_2020": tract,
            "vehicle_location": f"POINT ({tract} 0)",
        }
        return [
            vehicle(vehicle_id=vehicle_id, **location, **overrides)
            for vehicle_id in ids
        ]

    prior = (
        make_tract_vehicles(1, "11")
        + make_tract_vehicles(2, "21", "22")
        + make_tract_vehicles(3, "31")
    )
    prior += make_tract_vehicles(4, None, "41")
    current = (
        make_tract_vehicles(1, "0", city=" brook")
        + make_tract_vehicles(2, None)
        + make_tract_vehicles(3, "32")
    )
    current += make_tract_vehicles(4, "42", "41", city="Elsewhere")
    links_df = link_records_without_id(
        make_extract_df(spark, prior), make_extract_df(spark, current)
    )
    assert collect_sorted_rows(
        links_df, "rule", "prior_vehicle_id", "current_vehicle_id"
    ) == [
        ("same_address", "11", "0"),
        ("same_tract", None, "42"),
    ]


def test_linkage_materializes_few_full_rows_for_large_fleet(spark):
    ambiguous = [vehicle(vehicle_id=f"1{n}") for n in range(200)]
    unrelated = [
        vehicle(vehicle_id=f"2{n}", vin_number=f"V{n}", make="OHM") for n in range(200)
    ]
    unique_attrs = {"vin_number": "0BBB000001", "model": "TWO"}
    prior = [vehicle(vehicle_id=None), vehicle(vehicle_id="0", **unique_attrs)]
    current = [*ambiguous, *unrelated, vehicle(vehicle_id="3", **unique_attrs)]
    checkpoint_dir = get_checkpoint_dir(spark)
    files_before = list_data_files(checkpoint_dir)
    links_df = link_records_without_id(
        make_extract_df(spark, prior), make_extract_df(spark, current)
    )
    assert collect_sorted_rows(links_df, "prior_vehicle_id", "current_vehicle_id") == [
        ("0", "3")
    ]
    new_file_metadata = [
        pq.read_metadata(path)
        for path in list_data_files(checkpoint_dir).keys() - files_before
    ]
    assert (
        0
        < sum(
            meta.num_rows for meta in new_file_metadata if "county" in meta.schema.names
        )
        < 20
    )


def test_later_rule_links_only_if_earlier_rules_leave_one_candidate(spark):
    prior, current = [], []
    for make, unmatched_count in (("OHM", 1), ("AMP", 2)):
        for n in range(9):
            if n not in range(4, 4 + unmatched_count):
                city = "Brook" if n % 2 else "Elsewhere"
                current += [
                    vehicle(
                        vehicle_id=None, make=make, vin_number=f"{make}{n}", city=city
                    )
                ]
            prior += [
                vehicle(vehicle_id=f"{make}{n}", make=make, vin_number=f"{make}{n}")
            ]
        current += [vehicle(vehicle_id=None, make=make, vin_number=None)]
    links_df = link_records_without_id(
        make_extract_df(spark, prior), make_extract_df(spark, current)
    )
    assert links_df.count() == 16
    assert collect_sorted_rows(
        links_df.where("rule = 'same_model_and_point'"), "prior_vehicle_id"
    ) == [("OHM4",)]


def test_linkage_matches_reference_implementation(spark, either_size):
    rng = random.Random(1)

    def make_random_vehicle():
        tract, variant = (int(rng.random() ** 2 * 20) for _ in range(2))
        return vehicle(
            vehicle_id=rng.choice(
                [None, "0", *(str(rng.randint(1, 2000)) for _ in range(5))]
            ),
            vin_number=rng.choice([None, *[f"V{variant}"] * 9]),
            model=f"M{variant // 2}",
            city=rng.choice(["BROOK", "FORD", "WELL", None]),
            census_tract_2020=tract,
            vehicle_location=f"POINT ({tract} 0)",
            electric_range=rng.choice([0, 200]),
        )

    extracts = [[make_random_vehicle() for _ in range(500)] for _ in range(2)]
    extracts = [
        rows + rows[:50] + [vehicle(vehicle_id="hot")] * 40 for rows in extracts
    ]
    invalid_ids = {None, *PLACEHOLDER_IDS}
    shared_ids = (
        set.intersection(*({row["vehicle_id"] for row in rows} for rows in extracts))
        - invalid_ids
    )
    unmatched = [
        [
            *{
                tuple(row.values()): row
                for row in rows
                if row["vehicle_id"] not in shared_ids
            }.values()
        ]
        for rows in extracts
    ]
    expected = []
    for rule, columns in MATCH_RULES.items():
        groups = defaultdict(lambda: ([], []))
        for side, rows in enumerate(unmatched):
            for row in rows:
                groups[tuple(row[column] for column in columns)][side].append(row)
        for match_key, (prior, current) in groups.items():
            ids = [row["vehicle_id"] for row in prior + current]
            if (
                None not in match_key
                and len(prior) == len(current) == 1
                and invalid_ids & set(ids)
            ):
                expected.append((rule, *ids, prior[0]["census_tract_2020"]))
                unmatched[0].remove(prior[0])
                unmatched[1].remove(current[0])
    assert {link[0] for link in expected} == set(MATCH_RULES)
    links_df = link_records_without_id(
        *(make_extract_df(spark, rows) for rows in extracts)
    )
    compared_columns = (
        "rule",
        "prior_vehicle_id",
        "current_vehicle_id",
        "prior_census_tract_2020",
    )
    assert collect_sorted_rows(links_df, *compared_columns) == sort_rows(expected)


def test_linkage_precision_and_recall_on_held_out_ids(spark, sample_dir):
    registry = Registry(spark, sample_dir)
    prior_df = registry.prior_extract()
    current_df = registry.extract()
    is_held_out = (xxhash64("vehicle_id") % 20 == 0) & (col("vehicle_id") != "0")
    # No match rule uses the county column, so it can store the ground-truth ID.
    masked_df = current_df.withColumns(
        {
            "county": when(is_held_out, col("vehicle_id")),
            "vehicle_id": when(~is_held_out, col("vehicle_id")),
        }
    )
    links = link_records_without_id(prior_df, masked_df).where(
        isnotnull("current_county")
    )
    links = links.collect()
    # A link cannot be verified if the prior record is also missing its ID.
    verifiable_links = [
        link for link in links if link.prior_vehicle_id not in (None, *PLACEHOLDER_IDS)
    ]
    is_correct = [
        link.prior_vehicle_id == link.current_county for link in verifiable_links
    ]
    assert len(verifiable_links) > 0.95 * len(links)
    recoverable_ids_df = (
        current_df.where(is_held_out)
        .select("vehicle_id")
        .intersect(prior_df.select("vehicle_id"))
    )
    assert sum(is_correct) > 0.98 * len(is_correct)
    assert sum(is_correct) > 0.85 * recoverable_ids_df.count()


def test_null_keys_are_imputed_from_clear_majority_consistent_with_row(spark):
    vehicles = [
        *[vehicle()] * 3,
        vehicle(model="TWO"),
        vehicle(
            vehicle_id="filled", model=None, postal_code=None, electric_utility=None
        ),
        vehicle(vehicle_id="disagrees", make="OHM", model=None, city=None),
        vehicle(census_tract_2020=2, electric_utility="EAST"),
        vehicle(census_tract_2020=2, electric_utility="WEST"),
        vehicle(vehicle_id="tied", census_tract_2020=2, electric_utility=None),
    ]
    imputed_df = impute_natural_keys(make_extract_df(spark, vehicles))
    assert collect_sorted_rows(
        imputed_df, "vehicle_id", "model", "filled_columns", "recovered"
    ) == [
        ("disagrees", None, "city", False),
        ("filled", "ONE", "model,postal_code,electric_utility", True),
        ("tied", "ONE", "", False),
    ]


def test_invalid_and_outlier_points_map_to_most_common_valid_point_in_tract(spark):
    points = (
        ["POINT (1 2)"] * 3 + ["POINT (2 1)", "POINT (5 5)", None] + ["POINT (0 0)"] * 9
    )
    repairs_df = repair_points(
        make_extract_df(spark, [vehicle(vehicle_location=wkt) for wkt in points])
    )
    assert collect_sorted_rows(repairs_df.drop("census_tract_2020")) == [
        (None, 1, "missing", "POINT (1 2)"),
        ("POINT (0 0)", 9, "no_real_point", "POINT (1 2)"),
        ("POINT (2 1)", 1, "swapped", "POINT (1 2)"),
        ("POINT (5 5)", 1, "elsewhere", "POINT (1 2)"),
    ]
