from collections import Counter
from math import ceil

import pytest

from starloom.operators.sampling import stratified_sample
from starloom.session import create_local_dataframe
from tests.support import collect_sorted_rows

SCHEMA = "stratum string, value int"
SIZES = {None: 1, "": 10, "a": 11, "large": 3000}

# One third of the rows in the large stratum are duplicates of a single row.
ROWS = [
    (name, None if n >= 2000 else n)
    for name, size in SIZES.items()
    for n in range(size)
]


def draw_sample(spark, rows=ROWS, **options):
    return collect_sorted_rows(
        stratified_sample(
            create_local_dataframe(spark, rows, SCHEMA), ["stratum"], 10, **options
        )
    )


@pytest.fixture(scope="module")
def sample(spark):
    return draw_sample(spark)


def test_sample_size_is_exact_per_stratum(sample):
    sample_counts = Counter((stratum, size) for stratum, _, size, _ in sample)
    assert sample_counts == {
        (stratum, size): ceil(size / 10) for stratum, size in SIZES.items()
    }
    assert sum(weight for *_, weight in sample) == pytest.approx(len(ROWS))


def test_samples_without_replacement(sample):
    assert Counter(row[:2] for row in sample) <= Counter(ROWS)


def test_sampling_is_uniform_across_duplicates_and_value_ranges(sample):
    values = [value for stratum, value, *_ in sample if stratum == "large"]
    bucket_counts = Counter(
        None if value is None else value // 1000 for value in values
    )
    assert len(bucket_counts) == 3
    assert all(75 <= count <= 125 for count in bucket_counts.values())


def test_sample_is_independent_of_row_order_and_strategy(
    spark, sample, as_large_tables
):
    assert draw_sample(spark, ROWS[::-1]) == sample


def test_insufficient_margin_is_increased(spark, sample):
    assert draw_sample(spark, margin=0.1) == sample


def test_different_seed_produces_different_sample(spark, sample):
    assert draw_sample(spark, seed=1) != sample
