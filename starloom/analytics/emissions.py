"""Estimates of the fleet's annual fuel savings and avoided CO2 emissions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    exp,
    explode_outer,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from starloom.functions.text import parse_name_list, normalize_text
from starloom.model import Star
from starloom.operators.facts import flatten
from starloom.operators.joins import lookup_join
from starloom.registry import (
    BATTERY,
    PLAUSIBLE_INTENSITY,
    PLAUSIBLE_RANGE,
    PLUG_IN_HYBRID,
    VEHICLE_TYPE,
)


@dataclass(frozen=True)
class EmissionsAssumptions:
    """Model inputs not recorded in the registry. Defaults are approximations for passenger cars."""

    miles_per_year: float = 11_500
    gasoline_miles_per_gallon: float = 25
    co2_kg_per_gallon: float = 8.887
    kwh_per_mile: float = 0.32
    co2_kg_per_kwh: float = 0.37
    unrated_hybrid_range: float = 30


def avoided_emissions(
    star: Star,
    assumptions: EmissionsAssumptions = EmissionsAssumptions(),
    grid: DataFrame | None = None,
) -> DataFrame:
    """Estimate electric miles, fuel saved and net CO2 avoided per state, county and provider.

    Battery vehicles drive all their miles on electricity. Hybrids are assumed to charge nightly
    and have exponentially distributed daily distances, giving an electric share of
    1 - exp(-range / mean distance). Vehicles of unknown type are counted in ``vehicles`` but not
    in ``estimated_vehicles``, and contribute no savings.

    Names are normalized, and a vehicle with multiple providers is allocated equally among them.
    ``grid`` can override co2_kg_per_kwh per provider; intensity_reported flags those rows.
    """
    miles_by_type = _electric_miles(star.members[VEHICLE_TYPE], assumptions)
    utility_totals = (
        flatten(Star(star.fact, {**star.members, VEHICLE_TYPE: miles_by_type}))
        .groupBy("state", "county", "electric_utility")
        .agg(
            count("*").alias("vehicles"),
            count("electric_miles").alias("estimated_vehicles"),
            zeroifnull(F.sum("electric_miles")).alias("electric_miles"),
        )
    )
    allocated = _allocate_to_providers(
        utility_totals, ("vehicles", "estimated_vehicles", "electric_miles")
    )
    if grid is None:
        allocated = allocated.withColumn("co2_kg_per_kwh", lit(None).cast("double"))
    else:
        allocated = lookup_join(
            allocated, grid.select("provider", "co2_kg_per_kwh"), ["provider"], "left"
        )
    intensity = coalesce("co2_kg_per_kwh", lit(assumptions.co2_kg_per_kwh))

    gallons = col("electric_miles") / assumptions.gasoline_miles_per_gallon
    mwh = col("electric_miles") * assumptions.kwh_per_mile / 1000
    tailpipe_co2 = gallons * assumptions.co2_kg_per_gallon / 1000
    grid_co2 = mwh * intensity
    metrics = {
        "gallons_avoided": gallons,
        "electricity_mwh": mwh,
        "tailpipe_co2_tonnes": tailpipe_co2,
        "grid_co2_tonnes": grid_co2,
        "net_co2_tonnes_avoided": tailpipe_co2 - grid_co2,
        "intensity_reported": isnotnull("co2_kg_per_kwh"),
    }
    return allocated.withColumns(metrics).drop("co2_kg_per_kwh")


def get_latest_intensities(reports: DataFrame) -> DataFrame:
    """Return each provider's latest plausible co2_kg_per_kwh, by report year and then report ID."""
    valid_reports = reports.where(
        col("co2_grams_per_kwh").between(*PLAUSIBLE_INTENSITY)
    )
    latest_intensity = max_by("co2_grams_per_kwh", struct("report_year", "report_id"))
    by_provider = valid_reports.groupBy(
        normalize_text(col("provider")).alias("provider")
    )
    return by_provider.agg((latest_intensity / 1000).alias("co2_kg_per_kwh"))


def _allocate_to_providers(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Split measures equally among providers. Rows with none are kept under a null provider."""
    parsed = df.withColumn(
        "providers", parse_name_list(normalize_text(col("electric_utility")))
    )
    provider_count = greatest(array_size("providers"), lit(1))
    location_cols = (
        normalize_text(col(name)).alias(name) for name in ("state", "county")
    )
    return (
        parsed.withColumn("provider", explode_outer("providers"))
        .groupBy(*location_cols, "provider")
        .agg(*(F.sum(col(name) / provider_count).alias(name) for name in measures))
    )


def _electric_miles(
    vehicle_types: DataFrame, assumptions: EmissionsAssumptions
) -> DataFrame:
    vehicle_type = normalize_text(col("vehicle_type"))
    rated_range = col("electric_range")
    has_valid_range = rated_range.between(*PLAUSIBLE_RANGE)
    range_miles = when(has_valid_range, rated_range).otherwise(
        assumptions.unrated_hybrid_range
    )
    hybrid_share = 1 - exp(-range_miles / (assumptions.miles_per_year / 365))
    share = when(vehicle_type == BATTERY, 1.0).when(
        vehicle_type == PLUG_IN_HYBRID, hybrid_share
    )
    return vehicle_types.select(
        VEHICLE_TYPE.id_column,
        (share * assumptions.miles_per_year).alias("electric_miles"),
    )
