"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py --input data --output out/pieces

Each stage reads the materialized output of the previous stage. All stages except the last preserve
their input columns, including any extra ones. An empty corpus produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sendledger import build_session
from sendledger.llm.exact_dedup import drop_exact_duplicates
from sendledger.llm.jaccard_join import drop_near_duplicates
from sendledger.llm.mixing import mix_documents
from sendledger.llm.packing import pack_documents
from sendledger.llm.quality import drop_rejected
from sendledger.llm.queries import STANDARD_MIX, read_table, get_tokenizer_path
from sendledger.sources.scratch import scratch_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality policy.

    Null and empty texts are rejected as too short. Duplicate rows are kept or dropped together.
    """
    return drop_rejected(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace.

    Keeps the longest text, breaking ties by smallest id. Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per connected component of texts with a Jaccard similarity of at least 0.8.

    Keeps the smallest id, with null ids sorted last. Null text is treated as empty.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample rows to match the standard source mix, preserving their ids.

    A null source is treated as its own source, and a null text has zero words.
    """
    return mix_documents(docs, STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into sequence segments.

    A null or empty text produces a single end-of-text token.
    """
    return pack_documents(docs, get_tokenizer_path())


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's intermediate tables are cleaned up once its output has been written.
    """
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
