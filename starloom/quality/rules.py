"""Validation rules that detect correctly typed but invalid values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from starloom.functions.geo import is_real_point
from starloom.functions.rows import total
from starloom.operators.joins import union_all
from starloom.quality.profiling import ColumnGroups, complete_column_groups
from starloom.registry import (
    BATTERY,
    ELIGIBILITY_UNKNOWN,
    ELIGIBLE,
    NOT_ELIGIBLE,
    PLACEHOLDER_TEXTS,
    PLAUSIBLE_PRICE,
    PLAUSIBLE_RANGE,
    PLAUSIBLE_YEARS,
    PLUG_IN_HYBRID,
)

Condition = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """A condition that every non-null value of ``column`` should meet."""

    column: str
    name: str
    holds: Condition


def build_rule_report(
    df: DataFrame, rules: Sequence[Rule], column_groups: ColumnGroups = ()
) -> DataFrame:
    """Report checked_rows, failing_rows and the minimum failing string per column_name and rule.

    Rows are pre-aggregated, so each rule is evaluated once per distinct value, or once per distinct
    tuple of a column group.
    """
    return union_all(
        df.groupBy(*group)
        .count()
        .agg(array(*rule_results).alias("all"))
        .select(inline("all"))
        for group in complete_column_groups(column_groups, df.columns)
        if (
            rule_results := [
                _aggregate_rule_result(rule) for rule in rules if rule.column in group
            ]
        )
    )


def _aggregate_rule_result(rule: Rule) -> Column:
    value = col(rule.column)
    is_invalid = value.isNotNull() & ~rule.holds(value)
    return struct(
        lit(rule.column).alias("column_name"),
        lit(rule.name).alias("rule"),
        total("count", where=value.isNotNull()).alias("checked_rows"),
        total("count", where=is_invalid).alias("failing_rows"),
        F.min(when(is_invalid, value.cast("string"))).alias("first_bad_value"),
    )


def matches(pattern: str) -> Condition:
    return lambda text: text.rlike(rf"\A(?:{pattern})\z")


def one_of(*codes: str) -> Condition:
    return lambda text: text.isin(*codes)


def in_range(min_value: int, max_value: int, or_zero: bool = False) -> Condition:
    return lambda value: value.between(min_value, max_value) | ((value == 0) & or_zero)


def tidy_name(text: Column) -> Column:
    """Check that the text is words separated by single ASCII spaces and is not a placeholder."""
    has_invalid_whitespace = text.rlike(r"\A | \z|  |[\t\u00a0]")
    return ~has_invalid_whitespace & ~text.isin("", *PLACEHOLDER_TEXTS)


EXTRACT_RULES = (
    Rule("vin_number", "ten_letters_or_digits", matches("[A-Z0-9]{10}")),
    Rule("county", "tidy_name", tidy_name),
    Rule("city", "tidy_name", tidy_name),
    Rule("state", "two_letters", matches("[A-Z]{2}")),
    Rule("postal_code", "five_digits", in_range(1, 99_999)),
    Rule("model_year", "plausible", in_range(*PLAUSIBLE_YEARS)),
    Rule("make", "tidy_name", tidy_name),
    Rule("model", "tidy_name", tidy_name),
    Rule("vehicle_type", "known_code", one_of(BATTERY, PLUG_IN_HYBRID)),
    Rule(
        "cafv_eligibility",
        "known_code",
        one_of(ELIGIBLE, NOT_ELIGIBLE, ELIGIBILITY_UNKNOWN),
    ),
    Rule(
        "electric_range", "plausible_or_zero", in_range(*PLAUSIBLE_RANGE, or_zero=True)
    ),
    Rule("base_msrp", "plausible_or_zero", in_range(*PLAUSIBLE_PRICE, or_zero=True)),
    Rule("legislative_district", "plain_number", matches("[1-9][0-9]*")),
    Rule("vehicle_id", "plain_number", matches("[1-9][0-9]*")),
    Rule("vehicle_location", "real_point", is_real_point),
    Rule("electric_utility", "tidy_name", tidy_name),
    Rule("census_tract_2020", "eleven_digits", in_range(10**9, 10**11 - 1)),
)
