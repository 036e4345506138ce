"""Starloom: build, load, validate and maintain star schemas with PySpark."""

from starloom.model import Dimension, Star, StarSpec
from starloom.operators.dimensions import build_dimension
from starloom.operators.facts import derive_star, flatten, swap_keys
from starloom.operators.numbering import assign_dense_id
from starloom.plans.star_build import build_star_from_csv, read_star, write_star
from starloom.session import session_builder
from starloom.sources.delimited import read_delimited
from starloom.sources.parquet import read_table, write_table
from starloom.sources.scratch import scratch_scope

__all__ = [
    "Dimension",
    "Star",
    "StarSpec",
    "assign_dense_id",
    "build_dimension",
    "build_star_from_csv",
    "derive_star",
    "flatten",
    "read_delimited",
    "read_star",
    "read_table",
    "scratch_scope",
    "session_builder",
    "swap_keys",
    "write_star",
    "write_table",
]
