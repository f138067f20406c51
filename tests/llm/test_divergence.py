"""Test source divergence on synthetic documents against a reference that scores each source pair term by term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from millwright.llm import divergence, queries
from millwright.llm.divergence import (
    DivergenceConfig,
    compute_joint_cells,
    source_divergence,
    term_counts,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows, get_physical_plan

DOCUMENT_SCHEMA_WITH_LANG = DOCUMENT_SCHEMA.append(pa.field("lang", pa.string()))


def reference_divergence(rows, config):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, source, lang in rows:
        terms = [
            term.encode().lower().decode()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(lang, counter):
        smoothed = {
            t: counter[t] + config.smoothing
            for t, n in doc_freqs[lang].items()
            if n >= config.min_documents
        }
        total = sum(smoothed.values())
        return {
            term: 1 + config.scale * count // total for term, count in smoothed.items()
        }

    def compute_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    shares_by_group = {
        group: compute_shares(group[0], counter) for group, counter in counts.items()
    }
    for (lang, source), shares in shares_by_group.items():
        sources = [name for language, name in counts if language == lang]
        baseline = compute_shares(
            lang, sum((counts[lang, name] for name in sources), Counter())
        )
        pairs = {
            name: sum(
                compute_divergence(shares[t], shares_by_group[lang, name][t])
                for t in shares
            )
            for name in sources
            if name != source
        }
        terms = {
            t: compute_divergence(shares[t], baseline[t])
            for t in shares
            if counts[lang, source][t] and shares[t] > baseline[t]
        }
        for part, scores, limit in (
            ("pair", pairs, None),
            ("term", terms, config.top_terms),
        ):
            ranked = sorted((-value, item.encode()) for item, value in scores.items())[
                :limit
            ]
            yield from (
                (lang, source, part, item.decode(), -value, rank)
                for rank, (value, item) in enumerate(ranked, 1)
            )


def varied_documents():
    rng = random.Random(1)
    sources = ["web"] * 6 + ["books", "news", "", None, "𝒳", "Ａ", "wiki"]
    languages = ["en", "en", None]
    rows = [
        (
            n,
            generate_text(n, rng.randint(0, 80)),
            rng.choice(sources),
            rng.choice(languages),
        )
        for n in range(150)
    ]
    rows += [(*row, "en") for row in edge_case_documents()]
    rows += [
        (n, "Ünd ÜND und_AND and2and [z]`Z{a}@A\x7f", "ab"[n % 2], "de")
        for n in range(5)
    ]
    rows += [(1, "rare", "a", "no terms"), (2, "12", "b", "no terms")]
    return rows + [(3, "", "mute", "de"), (4, "x", "a", "one source")]


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceConfig(),
        DivergenceConfig(min_documents=3, top_terms=4, slab_terms=50, panel_sources=2),
    ],
)
def test_divergences_match_reference(stored, large_scale_spark, audit):
    rows = varied_documents()
    result_df = source_divergence(
        with_clashing_columns(
            stored(rows, DOCUMENT_SCHEMA_WITH_LANG, large_scale_spark)
        ),
        audit,
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_physical_plan(result_df)
    )
    expected = list(reference_divergence(rows, audit))
    assert ("no terms", "a", "pair", "b", 0, 1) in expected
    assert_rows(result_df, expected)


def test_slice_counts_are_aggregated_before_term_window(
    stored, large_scale_spark, monkeypatch
):
    monkeypatch.setattr(divergence, "_SLICE_BYTES", 30)
    rows = [
        (n, "the the" + " rare" * (n < 9) + " kept" * (n < 10), "abc"[n % 3], "en")
        for n in range(300)
    ]
    counts_df = term_counts(
        stored(rows, DOCUMENT_SCHEMA_WITH_LANG, large_scale_spark), 10
    )
    plan_nodes = re.findall(
        r"(\w+) \(\d+\)$", get_physical_plan(counts_df), re.MULTILINE
    )
    assert (
        plan_nodes.index("Window")
        < plan_nodes.index("HashAggregate")
        < plan_nodes.index("Exchange")
    )
    rows_at_threshold = [
        ("en", source, "kept", 10, count)
        for source, count in (("a", 4), ("b", 3), ("c", 3))
    ]
    assert_rows(
        counts_df,
        [*rows_at_threshold, *(("en", source, "the", 600, 200) for source in "abc")],
    )


def test_divergence_matches_hand_computed_example(stored):
    # At scale 100, the shares are 1 + 62 and 1 + 37 for source a, 1 + 33 and 1 + 66 for b, and 1 + 50 each for the language.
    rows = [(1, "x x x y", "a", "en"), (2, "y y", "b", "en")]
    result_df = source_divergence(
        stored(rows, DOCUMENT_SCHEMA_WITH_LANG),
        DivergenceConfig(min_documents=1, scale=100),
    ).drop("lang", "rank")
    expected_pairs = [("a", "pair", "b", 8 + 8), ("b", "pair", "a", 8 + 8)]
    assert_rows(
        result_df, [*expected_pairs, ("a", "term", "x", 1), ("b", "term", "y", 2)]
    )


def test_blocked_products_count_every_combination_of_levels(monkeypatch):
    monkeypatch.setattr(divergence, "_BLOCK_COLUMNS", 16)
    levels = np.random.default_rng(2).zipf(1.5, (300, 5)) - 1
    cell_counts = Counter()
    blocks = list(compute_joint_cells(levels, np.arange(5) < 4, np.arange(5) > 1))
    for *cell, num_terms in np.hstack(blocks).T.tolist():
        cell_counts[tuple(cell)] += num_terms
    pairs = [(left, right) for left in range(4) for right in range(max(left + 1, 2), 5)]
    assert len(blocks) > 5 and cell_counts == Counter(
        (*pair, *row[list(pair)]) for row in levels for pair in pairs
    )


def test_shares_stay_exact_beyond_64_bits(spark):
    count, total = 3 * 10**12 + 1, 7 * 10**13 + 3
    share_df = spark.sql(f"SELECT {count} AS count, {total} AS mass").select(
        divergence._smoothed_share("count", "mass", DivergenceConfig())
    )
    assert share_df.first()[0] == 1 + 10**9 * (count + 2) // total


def test_empty_input_returns_no_rows(stored):
    assert source_divergence(stored([], DOCUMENT_SCHEMA_WITH_LANG)).collect() == []


def test_query_matches_reference_sql(standard_spark, sample_dir):
    result_df = queries.source_divergences(standard_spark, sample_dir)
    assert_matches_sql(result_df, queries.SOURCE_DIVERGENCES_SQL, sample_dir)
