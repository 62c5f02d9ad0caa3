"""Distributed matrix inversion using block Gauss-Jordan elimination on square tiles."""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.operators.joins import union_by_name
from sendledger.sources.scratch import materialize

_TILE_KEY = ["tile_row", "tile_column"]
_TILE_SCHEMA = "tile_row bigint, tile_column bigint, cells array<double>"


def fundamental_matrix(
    transitions: DataFrame, requested_entries: DataFrame, size: int, tile_size: int
) -> DataFrame:
    """Return ``requested_entries`` with the ``value`` of the inverse of ``I - Q`` at each ``row`` and ``column``.

    ``transitions`` holds the entries of ``Q`` for an absorbing Markov chain, as zero-based ``row`` and ``column``
    plus ``value``. Runs one pass per ``tile_size`` states, and no task holds more than four tiles.
    """
    tiles_per_side = max(ceil(size / tile_size), 1)
    width = max(ceil(size / tiles_per_side), 1)
    row, column = F.col("row"), F.col("column")
    tile_coords = {
        "tile_row": F.floor(row / width),
        "tile_column": F.floor(column / width),
    }
    tile_coords["cell"] = (row % width * width + column % width).cast("int")

    def build_tile(key, pdf):
        cells = np.eye(width).ravel() * (key[0] == key[1]) - np.bincount(
            pdf.cell, pdf.value, width * width
        )
        return pd.DataFrame([(*key, cells)])

    tile_id = F.col("id")
    tile_origins = {
        "row": F.floor(tile_id / tiles_per_side) * width,
        "column": tile_id % tiles_per_side * width,
        "value": F.lit(0.0),
    }
    entries = union_by_name(
        transitions,
        transitions.sparkSession.range(tiles_per_side**2).withColumns(tile_origins),
    ).withColumns(tile_coords)
    tiles = (
        entries.select(*_TILE_KEY, "cell", "value")
        .groupBy(*_TILE_KEY)
        .applyInPandas(build_tile, _TILE_SCHEMA)
    )
    for pivot in range(tiles_per_side):
        tiles = materialize(_eliminate_pivot_tile(tiles, pivot, tiles_per_side, width))

    requests = (
        requested_entries.withColumns(tile_coords)
        .groupBy(*_TILE_KEY)
        .agg(F.collect_list(F.struct("*")).alias("requests"))
    )
    results = F.transform(
        "requests",
        lambda request: request.withField("value", F.col("cells")[request["cell"]]),
    )
    return (
        requests.join(tiles, _TILE_KEY)
        .select(F.inline(results))
        .select(*requested_entries.columns, "value")
    )


def _eliminate_pivot_tile(
    tiles: DataFrame, pivot: int, tiles_per_side: int, width: int
) -> DataFrame:
    """Run one elimination pass, updating each tile from the pivot tile and its pivot-row and pivot-column tiles."""

    def update_tile(key, pdf):
        row, column = key
        blocks = {
            (tile.tile_row, tile.tile_column): tile.cells.reshape(width, width)
            for tile in pdf.itertuples()
        }
        scaled = np.linalg.solve(
            blocks[pivot, pivot],
            np.eye(width) if column == pivot else blocks[pivot, column],
        )
        cells = (
            scaled
            if row == pivot
            else blocks[row, column] * (column != pivot) - blocks[row, pivot] @ scaled
        )
        return pd.DataFrame([(row, column, cells.ravel())])

    def replicate_pivot_tiles(
        df: DataFrame, index_col: str, target_col: str
    ) -> DataFrame:
        all_indices = F.sequence(F.lit(0).cast("bigint"), F.lit(tiles_per_side - 1))
        target_indices = F.when(F.col(index_col) == pivot, all_indices).otherwise(
            F.array(index_col)
        )
        return df.withColumn(target_col, F.explode(target_indices))

    # Repartition between the two steps so that no single task has to replicate the pivot tile to every other tile.
    row_replicated = replicate_pivot_tiles(tiles, "tile_row", "to_row").repartition(
        "to_row", "tile_column"
    )
    fully_replicated = replicate_pivot_tiles(row_replicated, "tile_column", "to_column")
    return fully_replicated.groupBy("to_row", "to_column").applyInPandas(
        update_tile, _TILE_SCHEMA
    )
