"""Ready-made reports on a corpus. Each takes a session and the folder with ``documents.parquet`` and its kin.

Where SQL can state a result, a ``<QUERY>_SQL`` constant beside the query does so for DuckDB, in the most
literal way. Spark never runs these; the tests hold each query against its statement.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendledger.llm import quality
from sendledger.llm.class_model import score_documents, train_class_model
from sendledger.llm.credentials import DETECTORS, find_credentials
from sendledger.llm.exact_dedup import find_exact_duplicates
from sendledger.llm.jaccard_join import JaccardJoin
from sendledger.llm.language_id import identify_languages, train_language_model
from sendledger.llm.main_text import extract_main_text, train_extractor
from sendledger.llm.mixing import MixConfig, count_copies, round_robin_weights
from sendledger.llm.packing import pack_documents
from sendledger.llm.text import in_fold, sanitize_text, without_white_space
from sendledger.sources.scratch import materialize

STANDARD_MIX = MixConfig(round_robin_weights([3, 1, 2]), budget=1.5, max_rate=2.0)


def read_table(
    spark: SparkSession, location: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def get_tokenizer_path(directory: str | None = None) -> Path:
    """Return the path of the byte-level BPE file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's metrics and failed rules, with its results under the base and latest policies."""
    metrics = materialize(quality.compute_quality_metrics(read_table(spark, location)))
    results = quality.apply_policy(metrics).withColumn(
        "base_failed", ~quality.BASE_POLICY.keeps(F.col("failed_bits"))
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_columns,
        *(name for name in results.columns if name not in leading_columns),
    )


QUALITY_VERDICTS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT row, place, word = lag(word) OVER in_order AS echoes,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM placed WINDOW in_order AS (PARTITION BY row ORDER BY place)
), repeats AS (
    SELECT row, count(DISTINCT place + step) AS covered
    FROM (FROM passages WHERE len(passage) = 8 QUALIFY count(*) OVER (PARTITION BY row, passage) > 1), range(8) t(step)
    GROUP BY row
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(regexp_extract_all(body, '\p{Lu}{2,}')) AS n_capital_runs,
           (SELECT count(*) FROM passages WHERE passages.row = split.row AND echoes) AS n_echo_words,
           len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters,
           len(list_filter(lines, lambda line: regexp_matches(line, '^ *[-*•] '))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) AS n_ellipsis_lines
    FROM split LEFT JOIN repeats USING (row)
), ledger AS (
    SELECT *, (n_words < 20)::BIGINT + 2 * (n_repeat_words > 0.3 * n_words)::INT
              + 4 * (n_symbols > 0.1 * n_words)::INT + 8 * (n_capital_runs > 0.4 * n_words)::INT
              + 16 * (n_echo_words > 0.25 * n_words)::INT + 32 * (n_dup_lines > 0.5 * n_lines)::INT
              + 64 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
              + 128 * (n_non_letters > 0.5 * word_chars)::INT + 256 * (n_bullet_lines > 0.9 * n_lines)::INT
              + 512 * (n_ellipsis_lines > 0.3 * n_lines)::INT AS failed_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_bits = 0 AS kept,
       n_lines, n_capital_runs, n_echo_words, n_non_letters, n_bullet_lines, n_ellipsis_lines, failed_bits,
       3 AS policy_version
FROM ledger
"""


def quality_rule_ablations(spark: SparkSession, location: str) -> DataFrame:
    """Report the effect of removing or adding each rule in each version of the quality policy."""
    metrics = quality.compute_quality_metrics(read_table(spark, location))
    return quality.ablate_rules(
        metrics, quality.BASE_POLICY, quality.JUNK_POLICY, quality.PROSE_POLICY
    )


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the strong-detector findings."""
    strong_kinds = [detector.kind for detector in DETECTORS if not detector.weak]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.concat_ws(",", spans)

    return find_credentials(read_table(spark, location)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda finding: finding["linked"]))
        .cast("bigint")
        .alias("n_linked"),
    )


def class_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's log probability under a class bigram model trained on 6/7 of the corpus."""
    docs = read_table(spark, location)
    held_out = in_fold(2, 7)
    model = train_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        ),
        *("base_score", "score", "perplexity"),
    )


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace."""
    digest = F.sha2(without_white_space(sanitize_text()), 256).alias("text_sha256")
    groups = find_exact_duplicates(read_table(spark, location), carry=[digest])
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_merit = 1 AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, coalesce(text, '') AS body, regexp_replace(body, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW by_merit AS (PARTITION BY content ORDER BY length(body) DESC, doc_id NULLS LAST)
"""


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return JaccardJoin(read_table(spark, location)).classes().drop("identity")


def languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a model trained on 4/5 of the corpus."""
    docs = read_table(spark, location)
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = pack_documents(
        read_table(spark, location), get_tokenizer_path(), payload=[checksum]
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Return each page's main text and its length, using a model trained on ``labelled_pages``."""
    texts = extract_main_text(pages, train_extractor(labelled_pages))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the words each document contributes to the standard mix, across all copies, with its source's target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    copy_counts = count_copies(read_table(spark, location), STANDARD_MIX)
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
