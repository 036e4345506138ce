"""Store intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.filesystem import join_path, resolve_hadoop_path
from starloom.sources.parquet import write_table

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path below ``spark.checkpoint.dir``."""
    scratch_dir = join_path(
        get_checkpoint_dir(spark), f"starloom-{purpose}-{uuid4().hex}"
    )

    def delete_scratch_dir() -> None:
        fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)

    register_scope_cleanup(delete_scratch_dir)
    return scratch_dir


def spool(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch storage and return a DataFrame that reads the stored copy.

    This truncates the lineage like a checkpoint, but also allows column pruning downstream and
    gives Spark size statistics.
    """
    return write_table(df, new_scratch_folder(df.sparkSession, "spool"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    DataFrames backed by those directories become unusable, so write results inside the block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def register_scope_cleanup(callback: Callable[[], object]) -> None:
    """Run ``callback`` when the innermost ``scratch_scope`` exits. No-op outside a scope."""
    if (scope := _scope.get()) is not None:
        scope.callback(callback)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``. Only a local session may go without, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()
