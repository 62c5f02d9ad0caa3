"""Tests for quality metrics, rule thresholds, policies and ablations."""

from sendledger.llm import quality, queries
from sendledger.llm.quality import BASE_POLICY, PROSE_POLICY, RULE_BITS, QualityPolicy
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_prose,
    read_rows,
    run_sql,
    write_documents,
)
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows


def distinct_words(count, start=0):
    return [
        f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(start, start + count)
    ]


def test_metrics_match_reference_sql(spark, tmp_path, small_tables):
    passage = random_prose("passage", 11)
    texts = [
        "a " * 8,
        "a " * 9,
        f"{passage} x {passage}\n{passage}",
        "one\n \n \none\none \n\ntwo\r\ntwo\r\n- a\n • b...\n* c… \r",
        "#*$%&|<> ÉÉ AB aB ... é",
    ]
    sample_rows = [
        (row["doc_id"], row["text"], None, None) for row in read_rows(small_tables)
    ]
    input_dir = write_documents(
        tmp_path,
        [*edge_case_rows(), *sample_rows, *((0, text, None, None) for text in texts)],
    )
    columns, expected = run_sql(input_dir, queries.QUALITY_VERDICTS_SQL)
    result = queries.quality_verdicts(spark, input_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_overlapping_repeats_count_each_word_once(spark):
    passage = distinct_words(9)
    texts = [
        "a " * 8,
        "a " * 9,
        " ".join([*passage, "x", *passage]),
        " ".join([*passage[:7], "x", *passage[:7], "y"]),
    ]
    metrics_df = quality.compute_quality_metrics(make_documents(spark, texts))
    assert_same_rows(
        metrics_df.select("doc_id", "n_repeat_words"), list(enumerate([0, 9, 18, 0]))
    )


def test_each_rule_fails_just_past_its_threshold(spark):
    words = distinct_words(100)
    lines = [" ".join(distinct_words(3, 3 * line)) for line in range(10)]

    def transform_first_n(items, n, transform):
        return [transform(item) for item in items[:n]] + items[n:]

    text_builders = {
        "too_short": lambda excess: " ".join(words[: 20 - excess]),
        "repeated_passages": lambda excess: " ".join(
            words[: 85 - excess] + words[: 15 + excess]
        ),
        "symbols": lambda excess: " ".join(
            transform_first_n(words, 10 + excess, "#{}".format)
        ),
        "shouting": lambda excess: " ".join(
            transform_first_n(words, 40 + excess, str.upper)
        ),
        "stutter": lambda excess: " ".join(
            transform_first_n(words[: 75 - excess], 25 + excess, "{0} {0}".format)
        ),
        "repeated_lines": lambda excess: "\n".join(
            [" ".join(words), *["again"] * (3 + excess)]
        ),
        "word_length": lambda excess: " ".join(word * 5 for word in words)
        + "x" * excess,
        "few_letters": lambda excess: " ".join(f"{word}123" for word in words)
        + "4" * excess,
        "bullet_list": lambda excess: "\n".join(
            transform_first_n(lines, 9 + excess, "- {}".format)
        ),
        "teasers": lambda excess: "\n".join(
            transform_first_n(lines, 3 + excess, "{}...".format)
        ),
    }
    rows = [
        (RULE_BITS[rule] * excess, text_builders[rule](excess), None, None)
        for rule in RULE_BITS
        for excess in (0, 1)
    ]
    for expected_bits, failed_bits in collect_rows(
        quality.compute_quality_metrics(make_documents(spark, rows)),
        "doc_id",
        "failed_bits",
    ):
        assert failed_bits == expected_bits


def test_ablations_match_policies_with_each_rule_toggled(spark):
    rows = [(bits, 10 + bits) for bits in (0, 0, 1, 2, 3, 4, 6, 6, 18, 512, 1023)]
    metrics_df = make_df(spark, "failed_bits bigint, n_words bigint", rows)
    ablations = {
        (row.policy_version, row.rule): row
        for row in quality.ablate_rules(metrics_df, BASE_POLICY, PROSE_POLICY).collect()
    }
    assert len(ablations) == 2 * len(RULE_BITS)
    for policy in (BASE_POLICY, PROSE_POLICY):
        baseline_word_counts = [
            n_words for bits, n_words in rows if not bits & policy.mask
        ]
        assert quality.apply_policy(metrics_df, policy).filter("kept").count() == len(
            baseline_word_counts
        )
        for rule, bit in RULE_BITS.items():
            toggled_policy = QualityPolicy(0, tuple(set(policy.rules) ^ {rule}))
            toggled_word_counts = [
                n_words for bits, n_words in rows if not bits & toggled_policy.mask
            ]
            failure_count = sum(bool(bits & bit) for bits, _ in rows)
            expected = (
                rule in policy.rules,
                failure_count,
                len(baseline_word_counts),
                len(toggled_word_counts),
                abs(sum(baseline_word_counts) - sum(toggled_word_counts)),
            )
            assert ablations[policy.version, rule][2:7] == expected
    assert ablations[1, "stutter"].implied_bits == RULE_BITS["repeated_passages"]


def test_verdicts_match_quality_labels(spark, medium_tables):
    labels_df = queries.read_table(spark, medium_tables, "labels")
    verdicts_df = (
        queries.quality_verdicts(spark, medium_tables)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert set(collect_rows(verdicts_df, "quality", "kept")) == {(0, False), (1, True)}


def test_filter_preserves_columns_without_shuffle_or_python_udf(odd_docs, no_docs):
    filtered_df = quality.drop_rejected(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"), [(4,), (-7,), (8,), (8,), (8,), (None,)]
    )
    assert not any(
        operator
        in get_physical_plan(quality.compute_quality_metrics(odd_docs))
        + get_physical_plan(filtered_df)
        for operator in ("Exchange", "Python")
    )
    assert quality.ablate_rules(
        quality.compute_quality_metrics(no_docs), PROSE_POLICY
    ).isEmpty()
