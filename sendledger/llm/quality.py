"""Document quality rules, with failures recorded as a bitmask.

Scanning the texts is the only expensive step, so it happens once: ``compute_quality_metrics`` computes each
document's metrics and sets one bit per failed rule. Once that table is stored, applying a policy version,
comparing versions and running ablations only need bitwise operations. Everything uses native Spark
expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.llm.text import (
    WORD_PATTERN,
    count_matches,
    evaluate_once,
    sanitize_text,
    split_on_whitespace,
)

PASSAGE_WORDS = 8

# The failure condition for each rule, given a document's metrics. A rule's position is its bit in stored
# bitmasks, so add new rules at the end. A metric exactly at its threshold passes.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda metrics: metrics.n_words < 20,
    "repeated_passages": lambda metrics: 100 * metrics.n_repeat_words
    > 30 * metrics.n_words,
    "symbols": lambda metrics: 100 * metrics.n_symbols > 10 * metrics.n_words,
    "shouting": lambda metrics: 100 * metrics.n_capital_runs > 40 * metrics.n_words,
    "stutter": lambda metrics: 100 * metrics.n_echo_words > 25 * metrics.n_words,
    "repeated_lines": lambda metrics: 100 * metrics.n_dup_lines > 50 * metrics.n_lines,
    "word_length": lambda metrics: ~metrics.word_chars.between(
        2 * metrics.n_words, 15 * metrics.n_words
    ),
    "few_letters": lambda metrics: 100 * metrics.n_non_letters
    > 50 * metrics.word_chars,
    "bullet_list": lambda metrics: 100 * metrics.n_bullet_lines > 90 * metrics.n_lines,
    "teasers": lambda metrics: 100 * metrics.n_ellipsis_lines > 30 * metrics.n_lines,
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum({RULE_BITS[name] for name in self.rules})

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        return failed_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
JUNK_POLICY = QualityPolicy(2, (*BASE_POLICY.rules, "symbols", "shouting", "stutter"))
PROSE_POLICY = QualityPolicy(
    3,
    (
        *JUNK_POLICY.rules,
        "repeated_lines",
        "word_length",
        "few_letters",
        "bullet_list",
        "teasers",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Compute each document's metrics and ``failed_bits`` in one scan without a shuffle.

    A null, empty or blank text has 0 for every metric and fails only ``too_short``.
    """
    return docs.select(
        "doc_id", F.inline(F.array(_build_quality_struct(sanitize_text())))
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the metrics table."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failed_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def drop_rejected(docs: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Return the documents that pass the policy, with all their columns. Duplicate rows get the same result."""
    return docs.filter(
        policy.keeps(_build_quality_struct(sanitize_text())["failed_bits"])
    )


def ablate_rules(metrics: DataFrame, *policies: QualityPolicy) -> DataFrame:
    """Report the effect of toggling each rule in each policy. Empty input produces no rows.

    ``failing`` counts documents that fail the rule, and ``kept`` those that pass the policy. ``kept_if_toggled``
    counts those that would pass if the rule were removed, or added where it is not ``enforced``. ``words_at_stake``
    is the word count of documents whose result would change. ``implied_bits`` is the bitmask of the other rules
    that every failing document also fails.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rule_pairs = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(policy.mask).alias("mask"),
            F.lit(rule).alias("rule"),
            F.lit(bit).alias("bit"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    failed_bits = F.col("failed_bits")
    mask = F.col("mask")
    bit = F.col("bit")
    fails_rule = failed_bits.bitwiseAND(bit) != 0
    is_kept = failed_bits.bitwiseAND(mask) == 0
    is_kept_if_toggled = failed_bits.bitwiseAND(mask.bitwiseXOR(bit)) == 0

    def sum_if(condition: Column, measure: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(measure)).otherwise(0))

    return (
        bitmask_counts.select("*", F.inline(F.array(*policy_rule_pairs)))
        .groupBy(
            "policy_version", "rule", (mask.bitwiseAND(bit) != 0).alias("enforced")
        )
        .agg(
            sum_if(fails_rule).alias("failing"),
            sum_if(is_kept).alias("kept"),
            sum_if(is_kept_if_toggled).alias("kept_if_toggled"),
            sum_if(is_kept != is_kept_if_toggled, "words").alias("words_at_stake"),
            F.bit_and(F.when(fails_rule, failed_bits.bitwiseXOR(bit))).alias(
                "implied_bits"
            ),
        )
    )


def _build_quality_struct(text: Column) -> Column:
    def add_failed_bits(metrics: Column) -> Column:
        bits = (
            F.when(fails_rule(metrics), RULE_BITS[name]).otherwise(0)
            for name, fails_rule in RULES.items()
        )
        return metrics.withField("failed_bits", reduce(add, bits).cast("bigint"))

    def split_text(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return F.struct(
            text.alias("text"),
            split_on_whitespace(text).alias("words"),
            lines.alias("lines"),
        )

    return evaluate_once(
        evaluate_once(evaluate_once(text, split_text), _compute_text_metrics),
        add_failed_bits,
    )


def _compute_text_metrics(parts: Column) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]

    def ends_with_ellipsis(line: Column) -> Column:
        return F.rtrim(line, F.lit(" \t\r")).endswith("...") | F.rtrim(
            line, F.lit(" \t\r")
        ).endswith("…")

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": evaluate_once(
            _build_passages(words), _count_repeated_passage_words
        ),
        "n_lines": F.size(lines),
        "n_capital_runs": count_matches(text, r"\p{Lu}{2,}"),
        "n_echo_words": F.size(
            F.filter(words, lambda word, index: word == F.get(words, index - 1))
        ),
        "n_non_letters": count_matches(text, r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_bullet_lines": F.size(
            F.filter(
                lines,
                lambda line: F.substring(F.ltrim(line), 1, 2).isin("- ", "* ", "• "),
            )
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in metrics.items())
    )


def _build_passages(words: Column) -> Column:
    """Return all word n-grams of length ``PASSAGE_WORDS``, in order."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - PASSAGE_WORDS + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda _, start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(PASSAGE_WORDS))
        ),
    )


def _count_repeated_passage_words(passages: Column) -> Column:
    """Count the words covered by duplicate passages. Sorting finds duplicates without a pairwise comparison."""

    def find_duplicate_starts(sorted_passages: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return item["passage"].isin(
                F.get(sorted_passages, index - 1)["passage"],
                F.get(sorted_passages, index + 1)["passage"],
            )

        return F.sort_array(F.filter(sorted_passages, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(PASSAGE_WORDS)
            ),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)

    indexed_passages = F.transform(
        passages,
        lambda passage, start: F.struct(passage.alias("passage"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(passages)) == F.size(passages)
    return F.when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(F.sort_array(indexed_passages), find_duplicate_starts),
            count_covered_words,
        )
    )
