"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are written once as Parquet. Unlike cached data, they survive
executor loss, support column pruning, and give Spark accurate sizes for choosing a join strategy.
"""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sendledger.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Codec for large results, whose repetitive codes and labels compress poorly with Spark's default.
COMPRESSION = "zstd"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new path accessible to all executors, valid until the application or ``scratch_scope`` ends."""
    folder = TemporaryFolder(
        spark,
        spark.conf.get(CHECKPOINT_SETTING, None) or _default_checkpoint_folder(spark),
    )
    _scoped_folders.get([]).append(folder)
    return f"{folder.path}/{label}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so they do not accumulate in long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using ``spark`` if given or else its own session."""
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently to keep the cluster utilized, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _default_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(TemporaryFolder(spark, tempfile.gettempdir()).path)
    return sc.getCheckpointDir()
