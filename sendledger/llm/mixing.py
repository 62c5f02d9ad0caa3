"""Mix sources to target weights by upsampling and downsampling whole documents.

A source's ``rate`` is its target divided by its size in words. Each document is emitted ``floor(rate)``
times, plus once more if its normalized hash is below the fractional part of the rate. Documents are never
sorted or collected by source, and the number of sources is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.llm.rows import document_key
from sendledger.llm.text import WORD_PATTERN, count_matches, sanitize_text
from sendledger.operators.joins import null_safe_join
from sendledger.operators.ordering import partitioned_prefix_scan
from sendledger.sources.scratch import materialize

Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_RANGE = 1 << 53


def round_robin_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = partitioned_prefix_scan(
            sources, [], [F.col("source").asc_nulls_last()]
        )
        weight_index = ((F.col("position") - 1) % len(pattern)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in pattern])[weight_index]
        ).drop("position")

    return assign_weights


def weights_by_source(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Look up weights by source name. Unlisted sources and the null source get ``default_weight``."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return lambda sources: sources.withColumn(
        "weight",
        F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default_weight)),
    )


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``budget`` times the total word count across sources by weight.

    Each source's sampling rate is capped at ``max_rate``, and the excess is redistributed to the others by weight.
    Sampling variance can leave a small source far from its target, so each uses the best of ``seeds`` hash seeds.
    """

    weighting: Weighting
    budget: float = 1.0
    max_rate: float = 2.0
    seeds: int = 16


def count_copies(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``size`` in words and ``copies``, with its source's size, ``target`` and ``rate``.

    Null is treated as a regular source, and a null text has size 0. A source with no words or zero weight
    has a target of 0 and no copies. Duplicate rows are each counted and get the same number of copies.
    The result is deterministic.
    """
    doc_sizes = _compute_document_sizes(docs)
    docs_with_plan = null_safe_join(
        doc_sizes, _build_sampling_plan(doc_sizes, config), ["source"], "left"
    )
    return docs_with_plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        _copies().alias("copies"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each document, with all its columns, the number of times given by ``count_copies``."""
    hashed_docs = docs.select(
        F.struct("*").alias("document"), "source", _sampling_hash()
    )
    # The plan is materialized, so Spark broadcasts it only if it is small, and otherwise splits skewed partitions.
    docs_with_plan = null_safe_join(
        hashed_docs,
        _build_sampling_plan(_compute_document_sizes(docs), config),
        ["source"],
        "left",
    )
    return docs_with_plan.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), _copies().cast("int")))
    ).select("document.*")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select(
            "doc_id",
            "source",
            count_matches(sanitize_text(), WORD_PATTERN).alias("size"),
            _sampling_hash(),
        )
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Materialize one row per source with its target, its rate and the seed that comes closest to the target."""
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    rates = materialize(_allocate_targets(config.weighting(sources), config))
    seed_errors = [
        F.struct(
            F.abs(F.sum(F.col("size") * _copies(F.lit(seed))) - F.col("target")),
            F.lit(seed).alias("seed"),
        )
        for seed in range(config.seeds)
    ]
    by_source = null_safe_join(doc_sizes, rates, ["source"], "left").groupBy(
        *rates.columns
    )
    return materialize(
        by_source.agg(F.array_min(F.array(*seed_errors))["seed"].alias("seed"))
    )


def _allocate_targets(weighted_sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget in proportion to weight, subject to each source's cap (water-filling).

    Sources reach their caps in ascending order of size / weight. For each source, assuming all earlier ones are
    capped, remaining budget / remaining weight gives a candidate scale factor. The largest is the solution.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    order = [F.try_divide(size, weight).asc_nulls_last(), "source"]
    running_totals = partitioned_prefix_scan(
        weighted_sources, [], order, totals=["source_size", "weight"]
    )
    remaining_budget = config.budget * F.col("total_source_size") - config.max_rate * (
        F.col("running_source_size") - size
    )
    remaining_weight = F.col("total_weight") - F.col("running_weight") + weight
    scale = (
        running_totals.filter(weight > 0)
        .agg(F.max(F.try_divide(remaining_budget, remaining_weight)))
        .first()[0]
        or 0.0
    )
    target = F.least(scale * weight, config.max_rate * size)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return weighted_sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _sampling_hash() -> Column:
    return F.xxhash64(document_key()).alias("lot")


def _copies(seed: Column | str = "seed") -> Column:
    uniform_sample = (
        F.pmod(F.xxhash64("lot", seed), F.lit(_RANDOM_RANGE)) / _RANDOM_RANGE
    )
    return F.floor("rate") + (uniform_sample < F.col("rate") % 1).cast("bigint")
