"""Repartitioning with a partition count that scales with input size."""

import math

from pyspark.sql import DataFrame

from sendledger.sources import files

# Rows take many times more space in a task's hash tables than they do in Parquet.
INPUT_BYTES_PER_TASK = 8 << 20

_FILES_MEASURED = 32


def cluster_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` so that several aggregations that group on them share one shuffle.

    Adaptive execution never splits aggregation partitions, and a partition that exceeds memory spills at
    every step. Large inputs therefore get more partitions than the session default, based on their file sizes.
    """
    num_partitions = math.ceil(_estimated_input_bytes(df) / INPUT_BYTES_PER_TASK)
    if num_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def _estimated_input_bytes(df: DataFrame) -> float:
    paths = sorted(df.inputFiles())
    sampled_paths = paths[:: len(paths) // _FILES_MEASURED + 1]
    return (
        sum(files.size_of(df.sparkSession, path) for path in sampled_paths)
        * len(paths)
        / max(len(sampled_paths), 1)
    )
