"""Near-duplicate detection: a self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingles are first collapsed into one *node*, so duplicates add no further cost. The
chosen-path search determines which blocks of nodes each node must be compared with. Only those candidates'
texts are read again. Each pair of blocks (a *tile*) is compared exactly and in a single task, so there are
no false positives and no link is counted twice.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import coalesce_zero
from sendledger.llm.batches import (
    splitmix64,
    slice_batches,
    configure_arrow_batch_size,
    iter_group_batches,
)
from sendledger.llm.chosen_path import SKETCH_SIZE, JoinSettings, find_candidates
from sendledger.llm.rows import (
    SaltedAggregator,
    filter_by_verdicts,
    document_sort_key,
    document_key,
    materialize_with_row_ids,
)
from sendledger.llm.shingles import (
    hash_shingles,
    compute_jaccard_matrix,
    compute_minhashes,
)
from sendledger.llm.text import sanitize_text
from sendledger.operators.graphs import connected_components
from sendledger.operators.joins import union_by_name
from sendledger.operators.sieve import BloomFilter
from sendledger.sources.scratch import materialize

_SIGNATURES_SCHEMA = (
    "identity struct<doc_id: bigint, text_hash: bigint>, digest binary, shingles bigint, sketch binary, "
    "roots array<bigint>"
)


class JaccardJoin:
    """A similarity self-join of documents. The constructor runs the candidate search; methods verify the candidates.

    Texts are split on ASCII whitespace and compared in lower case. A text with fewer words than the shingle size
    forms a single shingle, so it matches only its duplicates. Null and blank texts are duplicates of each other.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        configure_arrow_batch_size(docs.sparkSession)
        self._settings = settings
        self._texts = docs.select(
            "doc_id", document_key().alias("identity"), sanitize_text().alias("text")
        )
        raw_signatures_df = self._texts.drop("doc_id").mapInArrow(
            partial(_compute_signatures, settings, settings.runs), _SIGNATURES_SCHEMA
        )
        signatures_df = materialize_with_row_ids(raw_signatures_df).withColumn(
            "doc_id", F.col("identity.doc_id")
        )

        self._copies = SaltedAggregator(signatures_df, ["digest"], spread="row")
        representative = F.min_by(
            F.struct(document_sort_key().alias("rank"), "shingles", "sketch", "roots"),
            document_sort_key(),
        )
        groups_df = self._copies.totals(
            F.count("*").alias("copies"), representative.alias("first")
        )
        nodes_df = materialize(
            groups_df.select(
                "*", "first.*", F.col("first.rank.row").alias("node")
            ).drop("first")
        )
        self._nodes = nodes_df.drop("shingles", "sketch", "roots")
        node_docs_df = nodes_df.select(
            "node", "copies", "rank", "rank.identity", "rank.identity.doc_id"
        )
        self._candidates = materialize(
            find_candidates(nodes_df, settings).join(node_docs_df, "node")
        )

    def classes(self) -> DataFrame:
        """Return each document with its class and ``n_links``, the number of other documents similar to it.

        A class is a connected component of the similarity graph. ``class_id`` is its smallest id, and exactly
        one document with that id is marked ``kept``. ``identity`` disambiguates documents that share an id.
        """
        rank_type = self._nodes.schema["rank"].dataType.simpleString()
        links_df = materialize(
            self._compare(
                _count_links, f"rank {rank_type}, other {rank_type}, links bigint"
            )
        )
        components_df = connected_components(
            links_df.select(F.col("rank").alias("node"), "other")
        ).toDF("rank", "root")
        grouped_by_node = union_by_name(links_df, components_df).groupBy(
            F.col("rank.row").alias("node")
        )
        clustered_nodes_df = self._nodes.join(
            grouped_by_node.agg(
                F.sum("links").alias("links"), F.min("root").alias("root")
            ),
            "node",
            "left",
        )
        canonical_doc = F.coalesce("root", "rank")
        return self._copies.attach(clustered_nodes_df).select(
            "doc_id",
            canonical_doc["identity"]["doc_id"].alias("class_id"),
            (F.col("copies") - 1 + coalesce_zero("links")).alias("n_links"),
            (F.col("row") == canonical_doc["row"]).alias("kept"),
            "identity",
        )

    def members(self) -> DataFrame:
        """Map each document to ``stand_in``, the smallest id among its duplicates, which represents it in ``pairs``."""
        return self._copies.attach(self._nodes).select(
            "doc_id", F.col("rank.identity.doc_id").alias("stand_in")
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of representatives once, with its ``similarity``. Output size can be quadratic."""
        return self._compare(
            _list_pairs, "doc_id bigint, other_id bigint, similarity double"
        )

    def _compare(self, report: Callable[..., pa.RecordBatch], schema: str) -> DataFrame:
        texts_df = (
            BloomFilter(self._candidates, "doc_id")
            .hits(self._texts)
            .drop("doc_id")
            .dropDuplicates(["identity"])
        )
        block = F.col("block")
        other_block = F.col("other_block")
        tile_key = F.concat_ws(
            " ", F.least(block, other_block), F.greatest(block, other_block)
        )
        return (
            self._candidates.join(texts_df, "identity")
            .withColumn("other_block", F.explode("meets"))
            .select(
                tile_key.alias("tile"),
                "block",
                "other_block",
                "rank",
                "doc_id",
                "copies",
                "text",
            )
            .repartition("tile")
            .sortWithinPartitions("tile", "rank")
            .mapInArrow(partial(_compare_tiles, self._settings, report), schema)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``JaccardJoin`` class, preserving all columns."""
    return filter_by_verdicts(
        docs, JaccardJoin(docs, settings).classes().filter(F.col("n_links") > 0)
    )


def _compute_signatures(
    settings: JoinSettings, runs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_binary_array(rows: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes() for row in rows], pa.binary())

    for batch in slice_batches(batches, "text"):
        shingles, offsets = hash_shingles(batch["text"], settings.shingle_words)
        minhashes = compute_minhashes(shingles, offsets, SKETCH_SIZE, settings.seed)
        checksums = [
            np.add.reduceat(hashes, offsets[:-1])
            for hashes in (shingles, splitmix64(shingles))
        ]
        roots = pa.FixedSizeListArray.from_arrays(
            minhashes[:, :runs].ravel().view(np.int64), runs
        )
        yield pa.record_batch(
            {
                "identity": batch["identity"],
                "digest": to_binary_array(np.stack(checksums, 1)),
                "shingles": np.diff(offsets),
                "sketch": to_binary_array(minhashes.astype(np.uint8)),
                "roots": roots.cast(pa.list_(pa.int64())),
            }
        )


def _compare_tiles(
    settings: JoinSettings,
    report: Callable[..., pa.RecordBatch],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in iter_group_batches(
        slice_batches(batches, "text"), "tile"
    ):
        shingles, offsets = hash_shingles(batch["text"], settings.shingle_words)
        blocks = batch["block"].to_numpy()
        other_blocks = batch["other_block"].to_numpy()
        results = []
        for start, end in pairwise(tile_offsets):
            shingle_offsets = offsets[start : end + 1]
            similarity = compute_jaccard_matrix(
                shingles[shingle_offsets[0] : shingle_offsets[-1]],
                shingle_offsets - shingle_offsets[0],
            )
            # Pairs within a block are reported only in that block's own tile, not in cross-block tiles.
            linked = (similarity >= settings.threshold) & (
                other_blocks[start:end, None] == blocks[start:end]
            )
            np.fill_diagonal(linked, False)
            results.append(report(batch.slice(start, end - start), linked, similarity))
        yield pa.concat_batches(results)


def _count_links(
    tile: pa.RecordBatch, linked: np.ndarray, _: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's count of linked documents and the first node of its component within the tile."""
    component_ids = np.arange(len(tile))
    while not np.array_equal(
        component_ids,
        propagated_ids := np.where(linked, component_ids, component_ids[:, None]).min(
            1
        ),
    ):
        np.minimum.at(propagated_ids, component_ids, propagated_ids.copy())
        component_ids = propagated_ids[propagated_ids]
    link_counts = linked @ tile["copies"].to_numpy()
    return pa.record_batch(
        {
            "rank": tile["rank"],
            "other": tile["rank"].take(component_ids),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _list_pairs(
    tile: pa.RecordBatch, linked: np.ndarray, similarity: np.ndarray
) -> pa.RecordBatch:
    left, right = np.nonzero(np.triu(linked))
    doc_ids = tile["doc_id"]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(left),
            "other_id": doc_ids.take(right),
            "similarity": similarity[left, right],
        }
    )
