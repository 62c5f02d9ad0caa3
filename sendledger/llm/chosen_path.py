"""Candidate generation for set similarity joins using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). As in the paper, a
set's tokens are its MinHash values. Each run buckets sets by one sampled token, then recursively splits
large buckets on about ``1 / threshold`` tokens sampled using the bucket's path as the seed. A similar pair
therefore stays in one common bucket on average, while dissimilar pairs are separated. Small buckets are
compared by brute force. The target recall determines the number of runs, and all runs share the same shuffles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.llm.batches import (
    get_bytes_and_offsets,
    run_offsets,
    slice_batches,
    iter_group_batches,
)
from sendledger.llm.rows import SaltedAggregator
from sendledger.llm.text import evaluate_once
from sendledger.operators.joins import union_by_name
from sendledger.sources.scratch import materialize

# Number of MinHash values per sketch. The sketch stores one byte of each.
SKETCH_SIZE = 128

# Fraction of the false negative budget allocated to the sketch filter, which every pair must pass.
_SKETCH_FRACTION = 0.01

_CANDIDATES_SCHEMA = "node bigint, block bigint, meets array<bigint>"


@dataclass(frozen=True)
class JoinSettings:
    """Parameters for the similarity join.

    Two texts are similar if the Jaccard index of their ``shingle_words``-word shingles is at least ``threshold``.

    ``recall`` is the probability of finding a worst-case pair: one exactly at the threshold, whose buckets are
    split all the way to ``max_depth``. Buckets with more than ``bucket_size`` sets are split, within a task if
    they have up to ``task_size`` sets and by a shuffle otherwise. Texts are compared in blocks limited to about
    ``bucket_size`` sets or ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_size: int = 500
    task_size: int = 10_000
    max_depth: int = 6
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch tokens, which a similar pair reaches with high probability."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()),
                _SKETCH_FRACTION * (1 - self.recall),
            )
        )

    @property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        agreement = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
        num_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        collision_prob = agreement
        for _ in range(self.max_depth - 1):
            separation_prob = (1 - collision_prob) ** num_branches * (
                1 - extra_branch_prob * collision_prob
            )
            collision_prob = agreement * (1 - separation_prob)
        miss_prob = np.where(
            np.arange(SKETCH_SIZE + 1) < self.min_agreement, 1, 1 - collision_prob
        )
        for num_runs in range(1, SKETCH_SIZE + 1):
            if self._agreement_chances() @ miss_prob**num_runs <= 1 - self.recall:
                return num_runs
        raise ValueError(
            "this recall is out of reach at this threshold; lower it or max_depth"
        )

    def _agreement_chances(self) -> np.ndarray:
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        n = SKETCH_SIZE
        return np.array(
            [comb(n, k) * p_match**k * p_mismatch ** (n - k) for k in range(n + 1)]
        )


def find_candidates(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set that has candidate matches, with its ``node``, ``block`` and candidate blocks (``meets``).

    ``sets`` is a materialized table of ``node``, ``shingles`` (the shingle count), ``sketch`` and ``roots`` (the
    first token of each run). Emitting blocks instead of pairs prevents a thousand near-duplicates from producing
    a million rows. Similar sets usually share their largest bucket, so blocks are formed by partitioning that bucket.
    """
    node_buckets = _assign_task_buckets(sets, settings)
    largest_bucket = F.array_max("own")
    num_blocks = F.ceil(
        F.greatest(
            largest_bucket["size"] / settings.bucket_size,
            largest_bucket["volume"] / settings.block_shingles,
        )
    )
    block = F.xxhash64(
        largest_bucket["path"], F.pmod(F.xxhash64("node"), num_blocks)
    ).alias("block")
    members = node_buckets.join(sets, "node").select(
        "node", "sketch", block, F.inline("own")
    )
    return (
        _split_into_tiles(members, settings.task_size)
        .select("tile", "depth", "node", "block", "sketch")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_compare_sketches, settings), _CANDIDATES_SCHEMA)
        .groupBy("node", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("meets"))).alias("meets"))
    )


def _assign_task_buckets(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each node's buckets that need no further shuffle (``own``), with their ``size`` and ``volume`` in shingles.

    A set's paths depend only on the set itself, so all descendants of oversized root buckets are counted in one shuffle.
    The recursion is then derived from those counts: a bucket is reachable if its parent is oversized.
    """

    def add_bucket_stats(members: DataFrame) -> DataFrame:
        aggregator = SaltedAggregator(members, ["path"], spread="node")
        totals = aggregator.totals(
            F.count("*").alias("size"), F.sum("shingles").alias("volume")
        )
        return aggregator.attach(totals.filter(F.col("size") > 1))

    root_buckets = materialize(
        add_bucket_stats(
            sets.select("node", "shingles", F.explode("roots").alias("path"))
        )
    )
    oversized = root_buckets.filter(F.col("size") > settings.task_size).join(
        sets.select("node", "sketch"), "node"
    )
    descendants = add_bucket_stats(
        oversized.select("node", "shingles", F.inline(_descendant_buckets(settings)))
    )

    is_split = (F.col("size") > settings.task_size) & (
        F.col("depth") < settings.max_depth
    )
    paths_by_node = union_by_name(
        root_buckets.withColumn("depth", F.lit(1)), descendants
    ).groupBy("node")
    reachable_leaves = F.filter(
        "ends",
        lambda leaf: leaf["parent"].isNull()
        | F.array_contains("forks", leaf["parent"]),
    )
    return paths_by_node.agg(
        F.collect_list(F.when(is_split, F.col("path"))).alias("forks"),
        F.collect_list(
            F.when(~is_split, F.struct("size", "path", "volume", "parent", "depth"))
        ).alias("ends"),
    ).select("node", reachable_leaves.alias("own"))


def _descendant_buckets(settings: JoinSettings) -> Column:
    """Return all descendant buckets of ``path`` that a ``sketch`` hashes to.

    Each bucket samples one token per child, using its path as the seed.
    """
    num_branches, extra_branch_prob = divmod(1 / settings.threshold, 1)

    def build_children(bucket: Column) -> Column:
        parent = bucket["path"]
        depth = bucket["depth"] + 1

        def build_child(branch: Column) -> Column:
            token = F.substring(
                "sketch",
                F.pmod(F.hash(parent, branch), F.lit(SKETCH_SIZE)) + 1,
                F.lit(1),
            )
            return F.struct(
                F.xxhash64(parent, branch, token).alias("path"),
                parent.alias("parent"),
                depth.alias("depth"),
            )

        uniform_sample = F.pmod(F.xxhash64(parent), F.lit(1 << 32)) / (1 << 32)
        return F.transform(
            F.sequence(
                F.lit(1),
                int(num_branches) + (uniform_sample < extra_branch_prob).cast("int"),
            ),
            build_child,
        )

    def append_descendants(level: Column, depth: int) -> Column:
        if depth == settings.max_depth:
            return level
        next_level = F.flatten(F.transform(level, build_children))
        return F.concat(
            level,
            evaluate_once(
                next_level, lambda buckets: append_descendants(buckets, depth + 1)
            ),
        )

    root = F.struct(
        "path", F.lit(None).cast("bigint").alias("parent"), F.lit(1).alias("depth")
    )
    return F.filter(
        append_descendants(F.array(root), 1), lambda bucket: bucket["depth"] > 1
    )


def _split_into_tiles(members: DataFrame, task_size: int) -> DataFrame:
    """Assign one tile per bucket. Buckets still oversized are hash-partitioned into strips, with one tile per strip pair."""
    num_strips = F.ceil(F.col("size") / task_size)
    own_strip = F.col("own_strip")
    other_strip = F.col("other_strip")
    return (
        members.withColumn("own_strip", F.pmod(F.xxhash64("node", "path"), num_strips))
        .withColumn("other_strip", F.explode(F.sequence(F.lit(0), num_strips - 1)))
        .filter((num_strips == 1) | (own_strip != other_strip))
        .withColumn(
            "tile",
            F.xxhash64(
                "path",
                F.least(own_strip, other_strip),
                F.greatest(own_strip, other_strip),
            ),
        )
    )


def _split_buckets_locally(
    members: np.ndarray,
    sketches: np.ndarray,
    path: tuple[int, ...],
    remaining_depth: int,
    settings: JoinSettings,
) -> Iterator[np.ndarray]:
    """Recursively split a tile's rows in memory, up to ``remaining_depth`` levels, and yield the leaf buckets."""
    if len(members) <= settings.bucket_size or remaining_depth == 0:
        yield members
        return
    rng, (num_branches, extra_branch_prob) = np.random.default_rng(path), divmod(
        1 / settings.threshold, 1
    )
    for branch in range(int(num_branches) + (rng.random() < extra_branch_prob)):
        tokens = sketches[members, rng.integers(SKETCH_SIZE)]
        for token in np.unique(tokens).tolist():
            yield from _split_buckets_locally(
                members[tokens == token],
                sketches,
                (*path, token, branch + 1),
                remaining_depth - 1,
                settings,
            )


def _compare_sketches(
    settings: JoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all sketch pairs within each bucket and yield each node's candidate blocks.

    Vectorized across buckets by comparing every member with the one 1 position ahead, then 2, and so on.
    """
    min_agreement = settings.min_agreement
    for batch, tile_offsets in iter_group_batches(
        slice_batches(batches, "sketch"), "tile"
    ):
        sketches = get_bytes_and_offsets(batch["sketch"])[0].reshape(-1, SKETCH_SIZE)
        paths, remaining_depths = (
            batch["tile"].to_numpy().view(np.uint64),
            settings.max_depth - batch["depth"].to_numpy(),
        )
        buckets = [
            bucket
            for start, end in pairwise(tile_offsets)
            for bucket in _split_buckets_locally(
                np.arange(start, end),
                sketches,
                (int(paths[start]),),
                remaining_depths[start],
                settings,
            )
        ]
        flat_members = np.concatenate(buckets)
        sizes = [len(bucket) for bucket in buckets]
        remaining_in_bucket = (
            np.repeat(np.cumsum(sizes), sizes) - np.arange(len(flat_members)) - 1
        )

        blocks, block_indices = np.unique(
            batch["block"].to_numpy(), return_inverse=True
        )
        candidate_mask = np.zeros((len(batch), len(blocks)), bool)
        for distance in range(1, max(sizes)):
            positions = np.flatnonzero(remaining_in_bucket >= distance)
            left = flat_members[positions]
            right = flat_members[positions + distance]
            is_match = (
                np.bitwise_count(
                    (sketches[left] == sketches[right]).view(np.uint64)
                ).sum(1)
                >= min_agreement
            )
            candidate_mask[left[is_match], block_indices[right[is_match]]] = (
                candidate_mask[right[is_match], block_indices[left[is_match]]]
            ) = True
        row_indices, candidate_indices = np.divmod(
            np.flatnonzero(candidate_mask), len(blocks)
        )
        offsets = run_offsets(row_indices)
        candidate_blocks = pa.ListArray.from_arrays(
            offsets.astype(np.int32), blocks[candidate_indices]
        )
        yield batch.select(["node", "block"]).take(
            row_indices[offsets[:-1]]
        ).append_column("meets", candidate_blocks)
