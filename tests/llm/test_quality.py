"""Quality metrics match a reference implementation, and learned rules predict the labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from millwright.llm import decision_list, queries
from millwright.llm.corpus import read_corpus_table
from millwright.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from millwright.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.corpora import (
    LABEL_SCHEMA,
    edge_case_documents,
    collect_without_clashing_columns,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_rows, get_physical_plan

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeats = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * repeats > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(stored):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "a1",
        "1",
        "|",
        "é",
        "\x01",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    rows = edge_case_documents() + [
        (n, "".join(rng.choices(fragments, k=n * 2))) for n in range(150)
    ]
    rows += [(200 + n, "la " * n) for n in range(6)] + [
        (300, "a b c " * 9 + generate_text(1, 27)),
        (301, "x " * 20_000),
    ]
    result_df = evaluate_quality(with_clashing_columns(stored(rows)), DecisionList())
    assert_rows(
        result_df.select(*METRIC_COLUMNS),
        [reference_quality_metrics(*row[:2]) for row in rows],
    )
    assert result_df.filter(col("kept") == col("base_failed")).isEmpty()


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(5)

    def generate_examples(size):
        features = {name: rng.random(size) for name in "abcd"}
        return features, ((features["a"] > 0.6) & (features["b"] <= 0.5)) | (
            features["c"] > 0.9
        )

    (features, labels), (test_features, test_labels) = generate_examples(
        3000
    ), generate_examples(3000)
    model = learn_decision_list(
        features, labels ^ (rng.random(3000) < 0.03), min_support=10
    )
    assert [
        sorted({condition.statistic for condition in rule.conditions})
        for rule in model.rules
    ] in (
        [["a", "b"], ["c"]],
        [["c"], ["a", "b"]],
    )
    assert (
        np.any([rule.covers(test_features) for rule in model.rules], axis=0)
        == test_labels
    ).mean() > 0.98


@pytest.mark.parametrize("seed", range(3))
def test_learns_precise_rule_despite_larger_region_of_noisy_labels(seed):
    rng = np.random.default_rng(seed)
    features = {name: rng.random(6000) for name in "abc"}
    clean = features["b"] > 0.95
    noisy = features["a"] > 0.7
    model = learn_decision_list(features, clean | (noisy & (rng.random(6000) < 0.7)))
    covered = np.any([rule.covers(features) for rule in model.rules], axis=0)
    assert covered[clean].mean() > 0.98 and covered[~clean & ~noisy].mean() < 0.01


def test_does_not_overfit_random_labels():
    rng = np.random.default_rng(1)
    features = {name: rng.random(20_000) for name in "abcdefghi"}
    model = learn_decision_list(features, rng.random(20_000) < 0.3)
    assert sum(rule.covers(features).sum() for rule in model.rules) < 50


@pytest.mark.parametrize("above", [True, False])
def test_best_split_matches_exhaustive_search(above):
    def compute_gain(threshold):
        covered = positive[Condition("x", above, threshold).holds({"x": values})]
        return (
            covered.sum() * np.log2(covered.mean() / positive.mean())
            if covered.any()
            else 0
        )

    rng = np.random.default_rng(2)
    for size in range(2, 200):
        values, positive = rng.integers(0, 8, size).astype(float), np.append(
            rng.random(size - 1) < 0.4, True
        )
        split = decision_list._find_best_split("x", above, values, positive)
        best_gain = max(map(compute_gain, np.arange(-0.5, 8)))
        assert (compute_gain(split[1].threshold) if split else 0) == pytest.approx(
            best_gain, abs=1e-8
        )


def test_rejection_reason_is_first_matching_rule(stored):
    high_caps = Condition("capital_share", True, 0.3)
    high_digits = Condition("digit_share", True, 0.1)
    rules = DecisionList((Rule((high_caps, high_digits)), Rule((high_caps,))))
    upper_text = generate_text(1, 60).upper()
    result_df = evaluate_quality(
        stored(
            [
                (1, upper_text.replace(" ", "7 ")),
                (2, upper_text),
                (3, upper_text.lower()),
                (4, "SHORT"),
            ]
        ),
        rules,
    )
    reasons = [
        "capital_share > 0.3 and digit_share > 0.1",
        "capital_share > 0.3",
        None,
        "too few words",
    ]
    assert_rows(result_df.select("doc_id", "rejected_by"), enumerate(reasons, 1))


def test_filtering_preserves_all_columns_without_a_shuffle(stored):
    good_rows = [(n, generate_text(n, 80), "web") for n in range(30)] + [
        (None, generate_text("no id", 80), None)
    ] * 2
    bad_rows = [(n, generate_text(n, 80).upper(), "web") for n in range(30, 45)] + [
        (50, None)
    ]
    docs = with_clashing_columns(stored(good_rows + bad_rows))
    labels = [(n, int(n < 30)) for n in range(0, 45, 2)] + [
        (0, 1),
        (1, 0),
        (1, 1),
        (None, 0),
        (3, None),
        (999, 0),
    ]
    filtered_df = drop_low_quality(
        docs, learn_quality_rules(docs, stored(labels, LABEL_SCHEMA))
    )
    assert_rows(collect_without_clashing_columns(filtered_df), good_rows)
    assert "Exchange" not in get_physical_plan(filtered_df) and not uses_python_workers(
        get_physical_plan(filtered_df)
    )


def test_learns_no_rules_without_examples_of_both_classes(stored):
    docs = stored([(1, generate_text(1, 60)), (2, generate_text(2, 60))])
    assert (
        learn_quality_rules(docs, stored([(1, 0), (2, 0)], LABEL_SCHEMA))
        == DecisionList()
    )
    assert evaluate_quality(
        stored([]), learn_quality_rules(stored([]), stored([], LABEL_SCHEMA))
    ).isEmpty()


def test_rules_generalize_to_held_out_labels(standard_spark, sample_dir):
    docs, labels = (
        read_corpus_table(standard_spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    result_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    )
    held_out = (
        result_df.filter("NOT base_failed")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert (
        any(not row.quality for row in held_out)
        and np.mean([row.kept == row.quality for row in held_out]) > 0.97
    )


def test_query_computes_metrics_over_full_texts(
    standard_spark, sample_dir, sample_rows
):
    expected = [
        reference_quality_metrics(row["doc_id"], row["text"])
        for row in sample_rows("documents")
    ]
    assert_rows(
        queries.quality_verdicts(standard_spark, sample_dir).select(*METRIC_COLUMNS),
        expected,
    )
