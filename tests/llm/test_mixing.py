"""Test that mixing meets each source's target word count and that the output documents match the allocation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, lit, xxhash64

from millwright.llm import queries
from millwright.llm.mixing import (
    Mix,
    allocate_words,
    cycling_weights,
    mix_documents,
    named_weights,
)
from tests.llm.corpora import (
    edge_case_documents,
    collect_without_clashing_columns,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_rows, get_physical_plan


def reference_allocation(source_sizes, max_epochs=3):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets, remaining_budget = {}, sum(source_sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > max_epochs * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_epochs * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def assert_meets_targets(allocation, rows):
    source_sizes = count_words_by_source(rows)
    allocated_counts = Counter()
    targets = reference_allocation(source_sizes)
    assert_rows(
        [(row.doc_id, row.size) for row in allocation],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for row in allocation:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        allocated_counts[row.source] += row.taken
    assert all(
        abs(allocated_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    truncated_doc_counts = Counter(
        row.source for row in allocation if row.size and row.taken % row.size
    )
    assert max(truncated_doc_counts.values()) == 1


def test_targets_are_capped_redistributed_and_met(stored, large_scale_spark):
    rows = edge_case_documents() + [
        (n, generate_text(n, 30 + n % 9 * 300), f"s{n % 9 // 2}") for n in range(45)
    ]
    rows.append((50, "", "blank"))
    allocation_df = allocate_words(
        with_clashing_columns(stored(rows, session=large_scale_spark)), queries.MIX
    )
    assert_meets_targets(allocation_df.collect(), rows)
    assert_rows(allocate_words(stored(rows[::-1], files=5), queries.MIX), allocation_df)
    assert not uses_python_workers(get_physical_plan(allocation_df))


def test_mixed_document_word_counts_match_allocation(stored):
    rows = edge_case_documents() + [
        (n, "\n " + generate_text(n, 400), f"s{n % 4}") for n in range(60)
    ]
    docs_df = with_clashing_columns(stored(rows)).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    mixed_df = mix_documents(docs_df, queries.MIX)
    actual_counts = Counter()
    allocated_counts = Counter()
    for doc_id, text, source in collect_without_clashing_columns(mixed_df):
        assert any(row[0] == doc_id and (row[1] or "").startswith(text) for row in rows)
        actual_counts[doc_id, source] += len(split_words(text))
    for row in allocate_words(docs_df, queries.MIX).collect():
        allocated_counts[row.doc_id, row.source] += row.taken
    assert actual_counts == allocated_counts
    assert (
        mixed_df.dtypes == docs_df.dtypes
        and mixed_df.filter(col("n_chars") != length("text")).isEmpty()
    )


def test_budget_cutoff_can_fall_within_duplicate_rows(stored):
    rows = [(1, "a b c d", "copies")] * 5 + [
        (2, "e f g h i j k l m n", None),
        (3, "unwanted", "spam"),
    ]
    mix = Mix(named_weights({"copies": 10, None: 21}), max_epochs=2)
    expected = [(1, "a b c d", "copies")] * 2 + [(1, "a b c", "copies")] + [rows[5]] * 2
    assert_rows(mix_documents(stored(rows), mix), expected)


def test_empty_input_returns_no_rows(stored):
    assert mix_documents(stored([]), Mix(cycling_weights([1]))).isEmpty()


def test_query_meets_targets(standard_spark, sample_dir, sample_rows):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in sample_rows("documents")
    ]
    assert_meets_targets(queries.source_mix(standard_spark, sample_dir).collect(), rows)


def test_document_allocation_matches_sequential_multi_epoch_read(stored):
    rows = [(n, generate_text(n, 5 + n % 9), "abbbbbbc"[n % 8]) for n in range(48)]
    docs_df, expected_counts = stored(rows), Counter()
    sort_keys = dict(
        docs_df.select("doc_id", xxhash64(lit(0), "doc_id", "text")).collect()
    )
    for source, target in reference_allocation(count_words_by_source(rows)).items():
        budget = int(target + 0.5)
        for doc_id, text, _ in (
            sorted(
                (row for row in rows if row[2] == source),
                key=lambda row: sort_keys[row[0]],
            )
            * 3
        ):
            num_words = min(budget, len(split_words(text)))
            expected_counts[doc_id], budget = (
                expected_counts[doc_id] + num_words,
                budget - num_words,
            )
    assert_rows(
        allocate_words(docs_df, queries.MIX).select("doc_id", "taken"),
        expected_counts.items(),
    )
