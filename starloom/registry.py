"""Schemas and readers for the electric vehicle registry's extract, change feed and star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.model import Dimension, Star, StarSpec
from starloom.sources.filesystem import join_path
from starloom.sources.line_archive import restore_files
from starloom.sources.parquet import read_table
from starloom.sources.scratch import new_scratch_folder

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
MOMENT = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# The registry extract's schema, in CSV column order.
EXTRACT_SCHEMA = schema_of(
    vin_number=TEXT,
    county=TEXT,
    city=TEXT,
    state=TEXT,
    postal_code=INT,
    model_year=INT,
    make=TEXT,
    model=TEXT,
    vehicle_type=TEXT,
    cafv_eligibility=TEXT,
    electric_range=INT,
    base_msrp=INT,
    legislative_district=TEXT,
    vehicle_id=TEXT,
    vehicle_location=TEXT,
    electric_utility=TEXT,
    census_tract_2020=BIGINT,
)
EXTRACT_COLUMNS = tuple(EXTRACT_SCHEMA.fieldNames())

ARCHIVED_LINES_SCHEMA = schema_of(file_name=TEXT, line_no=BIGINT, line_text=TEXT)

GRID_REPORTS_SCHEMA = schema_of(
    report_id=BIGINT, provider=TEXT, report_year=INT, co2_grams_per_kwh=INT
)

CHANGE_FEED_SCHEMA = StructType(
    schema_of(
        change_id=BIGINT, change_kind=TEXT, changed_at=MOMENT, published_at=MOMENT
    ).fields
    + EXTRACT_SCHEMA.fields
)
# Sort key for changes to the same vehicle; the latest change takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")

# The codes used in change_kind, vehicle_type and cafv_eligibility.
ADD, UPDATE, REMOVE = "add", "update", "remove"
BATTERY, PLUG_IN_HYBRID = "BEV", "PHEV"
ELIGIBLE = "Eligible"
NOT_ELIGIBLE = "Not eligible, short range"
ELIGIBILITY_UNKNOWN = "Unknown"

# Placeholders the registry uses for an unknown string or vehicle_id, besides leaving it empty.
PLACEHOLDER_TEXTS = ("N/A", "NULL")
PLACEHOLDER_IDS = ("0", *PLACEHOLDER_TEXTS)

# Inclusive (min, max) bounds for electric_range, base_msrp, model_year and co2_grams_per_kwh.
# Values outside these bounds are treated as data errors.
PLAUSIBLE_RANGE = (1, 700)
PLAUSIBLE_PRICE = (1_000, 500_000)
PLAUSIBLE_YEARS = (1990, 2050)
PLAUSIBLE_INTENSITY = (0, 2000)

VEHICLE_TYPE = Dimension(
    "vehicletype",
    (
        "make",
        "model",
        "model_year",
        "vehicle_type",
        "cafv_eligibility",
        "electric_range",
    ),
    "vehicletype_id",
)
LOCATION = Dimension(
    "location", ("county", "city", "state", "postal_code"), "location_id"
)
UTILITY = Dimension("electricutility", ("electric_utility",), "electric_utility_id")

VEHICLE_STAR = StarSpec(
    "vehicle",
    (VEHICLE_TYPE, LOCATION, UTILITY),
    row_id="vehicle_id",
    row_order=("vin_number",),
)


def select_feed_schema(*names: str) -> StructType:
    """Select the named fields from the change feed schema, which includes all extract columns."""
    return StructType([CHANGE_FEED_SCHEMA[name] for name in names])


def dimension_schema(dimension: Dimension) -> StructType:
    """Return the schema of a dimension table in the vehicle star."""
    return select_feed_schema(*dimension.columns).add(dimension.id_column, BIGINT)


VEHICLE_FACT_SCHEMA = schema_of(
    vin_number=TEXT,
    base_msrp=INT,
    legislative_district=TEXT,
    vehicle_id=BIGINT,
    vehicle_location=TEXT,
    census_tract_2020=BIGINT,
    vehicletype_id=BIGINT,
    location_id=BIGINT,
    electric_utility_id=BIGINT,
)

STAGED_FACT = "stage_vehicles"
STAGED_DIMENSIONS = {
    VEHICLE_TYPE: "stage_vehicle_types",
    LOCATION: "stage_locations",
    UTILITY: "stage_utilities",
}


class Registry:
    """Reader for the registry's tables, stored as ``<name>.parquet`` in one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def path(self, name: str) -> str:
        return join_path(self._data_dir, f"{name}.parquet")

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        return read_table(self._spark, self.path(name), schema)

    def extract(self) -> DataFrame:
        """Read the latest full extract."""
        return self.table("registrations", EXTRACT_SCHEMA)

    def prior_extract(self) -> DataFrame:
        """Read the previous full extract."""
        return self.table("registrations_prior", EXTRACT_SCHEMA)

    def changes(self) -> DataFrame:
        """Read the changes published since the latest extract, including duplicates."""
        return self.table("registration_changes", CHANGE_FEED_SCHEMA)

    def staged_star(self) -> Star:
        """Read the star schema that the last build staged for the warehouse."""
        dim_dfs = {
            dimension: self.table(name, dimension_schema(dimension))
            for dimension, name in STAGED_DIMENSIONS.items()
        }
        return Star(self.table(STAGED_FACT, VEHICLE_FACT_SCHEMA), dim_dfs)

    def grid_reports(self) -> DataFrame:
        """Read the annual carbon intensity (CO2 per kWh) reported by individual providers."""
        return self.table("grid_intensity", GRID_REPORTS_SCHEMA)

    def delivery_lines(self) -> DataFrame:
        """Read a delivery of CSV files, archived as one row per line."""
        return self.table("extract_lines", ARCHIVED_LINES_SCHEMA)

    def restore_delivery(self) -> str:
        """Restore the archived delivery's files to a scratch directory and return its path."""
        output_dir = new_scratch_folder(self._spark, "delivery")
        restore_files(self.delivery_lines(), output_dir)
        return output_dir
