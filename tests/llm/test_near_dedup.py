"""Test that the Jaccard similarity join finds the same links as a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from millwright.llm import near_dedup, queries
from millwright.llm.components import connected_components
from millwright.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from millwright.llm.set_join import (
    BlockIndex,
    Threshold,
    WeightedSet,
    group_by_anchor,
    join_chunks,
    compute_link_matrix,
)
from millwright.llm.shingles import build_shared_shingle_sets
from tests.llm.corpora import (
    edge_case_documents,
    collect_without_clashing_columns,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_rows


def get_shingles(text, size=5):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_dedup(rows, shingle_size=5, threshold=Fraction(4, 5)):
    shingle_sets = [get_shingles(row[1], shingle_size) for row in rows]
    link_counts = [0] * len(rows)
    clusters = [{n} for n in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            for member in (merged_cluster := clusters[left] | clusters[right]):
                clusters[member] = merged_cluster
    cluster_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in clusters
    ]
    return [
        (row[0], len(shingle_sets[n]), cluster_ids[n], link_counts[n])
        for n, row in enumerate(rows)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [f"own{rng.random()}"]]
        )
    return " ".join(words)


def near_duplicate_texts():
    """Return lightly edited copies, a chain of sliding windows, templated texts, and texts with a shared passage."""
    rng = random.Random(7)
    passage = generate_text("passage", 40)
    template = generate_text("template", 84)
    texts = [
        apply_random_edits(generate_text(n % 4, 60 + n % 4 * 40), rng, n // 4 % 5)
        for n in range(120)
    ]
    texts += [
        " ".join(generate_text("chain", 200).split()[start : start + 60])
        for start in range(0, 140, 5)
    ]
    texts += [f"{template} {generate_text((n, 'field'), n % 16)}" for n in range(64)]
    texts += [
        f"{generate_text((n, 'own'), 8)} {generate_text('lone template', 50)}"
        for n in range(6)
    ]
    texts += [f"{passage} {generate_text((n, 'body'), 30)}" for n in range(20)]
    texts += [
        "one two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("short_prefix", [3, near_dedup._SHORT_PREFIX])
def test_clusters_match_brute_force_on_near_duplicates_and_edge_cases(
    stored, large_scale_spark, monkeypatch, short_prefix
):
    monkeypatch.setattr(near_dedup, "_SHORT_PREFIX", short_prefix)
    rows = [
        *enumerate(near_duplicate_texts()),
        *edge_case_documents(),
        (5000, generate_text("long", 29_000)),
        (5001, generate_text("no id", 59)),
    ]
    docs_df = with_clashing_columns(stored(rows, session=large_scale_spark))
    assert_rows(
        find_near_duplicate_clusters(docs_df, chunk_sets=6),
        brute_force_near_dedup(rows),
    )


def test_close_variants_are_linked_without_pairwise_comparison(
    stored, large_scale_spark, monkeypatch
):
    def make_variant(positions):
        return " ".join(
            "the" if position in positions else word
            for position, word in enumerate(base_words)
        )

    def join_chunks_spy(threshold, batches):
        for batch in batches:
            comparison_count.add(
                sum(
                    len(row["indexed"]) * len(row["probes"] or row["indexed"])
                    for row in batch.to_pylist()
                )
            )
            yield from join_chunks(threshold, [batch])

    base_words = generate_text("base", 400).split()
    comparison_count = large_scale_spark.sparkContext.accumulator(0)
    monkeypatch.setattr(near_dedup, "join_chunks", join_chunks_spy)
    rows = list(enumerate(map(make_variant, combinations(range(5, 400, 10), 2))))
    clusters_df = find_near_duplicate_clusters(stored(rows, session=large_scale_spark))
    assert_rows(clusters_df, [(doc_id, 396, 0, len(rows) - 1) for doc_id, _ in rows])
    assert comparison_count.value < 10 * len(rows)


def test_shuffle_volume_stays_linear_for_boilerplate_texts(stored, spark, monkeypatch):
    def join_chunks_spy(threshold, batches):
        for batch in batches:
            shuffled_set_count.add(
                len(batch["indexed"].flatten()) + len(batch["probes"].flatten())
            )
            yield from join_chunks(threshold, [batch])

    rng = random.Random(5)
    passages = [generate_text(n, 30) for n in range(30)]
    shuffled_set_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(near_dedup, "join_chunks", join_chunks_spy)
    rows = [(n, " ".join(rng.sample(passages, 8))) for n in range(1000)]
    assert_rows(
        find_near_duplicate_clusters(stored(rows)), brute_force_near_dedup(rows)
    )
    assert shuffled_set_count.value < 20 * len(rows)


def test_custom_shingle_size_and_threshold(stored):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 7))))
        for n in range(150)
    ]
    assert_rows(
        find_near_duplicate_clusters(stored(rows), 1, 0.5),
        brute_force_near_dedup(rows, 1, Fraction(1, 2)),
    )


def test_weighted_tokens_preserve_shingle_overlap_across_batches(stored):
    texts = near_duplicate_texts()[:70]
    shingle_sets = sorted(
        build_shared_shingle_sets(
            stored(enumerate(texts)), 5, batch_bytes=3000
        ).collect()
    )
    for left, right in combinations(shingle_sets, 2):
        overlap = sum(
            weight
            for token, weight in zip(left.tokens, left.weights, strict=True)
            if token in right.tokens
        )
        assert overlap == len(
            get_shingles(texts[left.row_key.doc_id])
            & get_shingles(texts[right.row_key.doc_id])
        )
        assert [token for token in left.tokens if token in right.tokens] == [
            t for t in right.tokens if t in left.tokens
        ]


@pytest.mark.parametrize("similarity", [0.3, 0.8, 1.0])
def test_link_matrix_matches_pairwise_jaccard(similarity):
    rng = random.Random(2)
    threshold = Threshold.of(similarity)
    weights = {token: rng.randint(1, 4) for token in range(40)}
    sets = []
    for node in range(150):
        node_weights = {
            token: weights[token]
            for token in range(node // 50 * 4, 40)
            if rng.random() > node % 5 * 0.04
        }
        sets.append(
            WeightedSet(node, sum(node_weights.values()) + node % 3, 1, node_weights)
        )

    def meets_threshold(left, right):
        overlap = sum(
            weights[token] for token in left.weights.keys() & right.weights.keys()
        )
        return Fraction(overlap, left.size + right.size - overlap) >= Fraction(
            str(similarity)
        )

    assert len(group_by_anchor(sets, threshold)) < len(sets)
    assert compute_link_matrix(sets, sets[::2], threshold).tolist() == [
        [meets_threshold(a, b) for b in sets[::2]] for a in sets
    ]


def test_probe_prunes_candidates_by_position_and_block_size():
    sets = [
        WeightedSet(0, 100, 1, {1: 95}),
        WeightedSet(1, 115, 1, {1: 95}),
        WeightedSet(2, 100, 1, {7: 15, 2: 85}),
    ]
    index = BlockIndex(sets, Threshold.of(0.8), least_demand=0)
    assert index.candidates(WeightedSet(9, 100, 1, {1: 95}), demand=400) == [0]
    assert index.candidates(WeightedSet(9, 95, 1, {2: 85, 3: 10}), demand=380) == []


def test_connected_components_on_long_chain_and_large_star(large_scale_spark):
    edges_df = large_scale_spark.range(400).selectExpr(
        "id", "if(id < 100, least(id + 1, 99), 250)"
    )
    labels = dict(connected_components(edges_df).collect())
    assert len(labels) == 400 and labels[0] != labels[250]
    assert all(
        label == labels[0 if node < 100 else 250] for node, label in labels.items()
    )


def test_keeps_first_document_per_cluster(stored):
    text = generate_text(1, 100)
    expected = [
        (2, f"{text} more", "b"),
        (2, generate_text(2, 100), "c"),
        (5, None, None),
        (6, "", "e"),
    ]
    rows = [*expected, expected[0], (3, text, "a"), (None, text.upper(), "d")]
    assert_rows(
        collect_without_clashing_columns(
            drop_near_duplicates(with_clashing_columns(stored(rows)))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(stored):
    assert find_near_duplicate_clusters(stored([])).isEmpty()


def test_query_matches_reference_sql(standard_spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(standard_spark, sample_dir),
        queries.NEAR_DUPLICATES_SQL,
        sample_dir,
    )
