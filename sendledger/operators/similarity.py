"""Fuzzy matching of strings within an edit distance of one, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Deletion variants are generated within blocks of this length, so a long string is not copied once per character.
_BLOCK_SIZE = 64


def find_pairs_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all ``left_text``, ``right_text`` pairs at edit ``distance`` 0 or 1 from two tables of distinct ``text``.

    Two such strings become equal after deleting at most one character from each, so the tables are
    joined on hashes of these deletion variants. Unlike a shared prefix, a shared variant means that nearly
    the whole string matches, which keeps every join key selective. Each table is read twice.
    """
    candidates = (
        _hash_deletion_variants(left, "left_id")
        .join(_hash_deletion_variants(right, "right_id"), "variant")
        .drop("variant")
        .distinct()
    )
    for side, texts in (("left", left), ("right", right)):
        text_lookup = texts.select(
            F.xxhash64("text").alias(f"{side}_id"), F.col("text").alias(f"{side}_text")
        )
        candidates = candidates.join(text_lookup, f"{side}_id")
    distance = F.levenshtein("left_text", "right_text", 1)
    return candidates.select(
        "left_text", "right_text", distance.alias("distance")
    ).filter(F.col("distance") >= 0)


def _hash_deletion_variants(texts: DataFrame, id_col: str) -> DataFrame:
    """Hash every single-character deletion of each string, plus the unmodified string once per block.

    A variant is hashed in three parts: the prefix before the block, ``_BLOCK_SIZE - 1`` characters, and the suffix.
    """
    text = F.col("text")
    start = F.col("start")
    block = F.col("block")
    delete_pos = F.col("cut")
    blocks = texts.select(
        F.xxhash64(text).alias(id_col),
        text,
        F.explode(F.sequence(F.lit(0), F.length(text), F.lit(_BLOCK_SIZE))).alias(
            "start"
        ),
    ).select(
        id_col,
        F.xxhash64(F.left(text, start)).alias("before"),
        F.substring(text, start + 1, _BLOCK_SIZE).alias("block"),
        F.xxhash64(F.substr(text, start + _BLOCK_SIZE)).alias("rest_if_whole"),
        F.xxhash64(F.substr(text, start + _BLOCK_SIZE + 1)).alias("rest_if_cut"),
    )
    original_hash = F.xxhash64(
        "before", F.substring(block, 1, _BLOCK_SIZE - 1), "rest_if_whole"
    )
    deletion_hash = F.xxhash64(
        "before", F.overlay(block, F.lit(""), delete_pos, 1), "rest_if_cut"
    )
    return blocks.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(block)))
    ).select(
        id_col,
        F.when(delete_pos == 0, original_hash)
        .otherwise(deletion_hash)
        .alias("variant"),
    )
