"""Test that block-based exact deduplication finds the same groups as full-text comparison."""

import hashlib
import re
from collections import defaultdict

from millwright.llm import exact_dedup, queries
from millwright.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.llm.corpora import (
    edge_case_documents,
    collect_without_clashing_columns,
    generate_text,
    uses_python_workers,
    with_clashing_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows, get_physical_plan


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


def test_edge_case_groups_match_reference(stored):
    rows = [
        *edge_case_documents(),
        (1, generate_text("long", 30_000)),
        (2, generate_text("long", 30_000) + " "),
        (3, generate_text("no id", 60)),
    ]
    groups_df = find_duplicate_groups(
        with_clashing_columns(stored(rows)), block_bytes=32 << 10
    )
    assert_rows(groups_df, reference_exact_dedup(rows))
    assert not uses_python_workers(get_physical_plan(groups_df))


def test_groups_stay_exact_with_hot_keys_and_hash_collisions(
    stored, large_scale_spark, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 2)
    texts = ["ab" * n for n in range(7)] + [
        "abcd",
        "cdab",
        "abcdab",
        "ababcd",
        "abc",
        "abc\0",
        "aé",
        "aè",
        "ABCD",
    ]
    rows = list(enumerate(texts * 2 + ["abcdabcdab"] * 20))
    assert_rows(
        find_duplicate_groups(stored(rows, session=large_scale_spark), block_bytes=2),
        reference_exact_dedup(rows),
    )


def test_keeps_one_full_row_per_distinct_text(stored):
    rows = [
        (1, "a", "x"),
        (2, "a", "z"),
        (2, "a", "y"),
        (2, "b", "x"),
        (None, "c", None),
        (3, None, "x"),
        (0, "", "x"),
    ]
    deduplicated_df = drop_exact_duplicates(with_clashing_columns(stored(rows)))
    assert_rows(
        collect_without_clashing_columns(deduplicated_df),
        [(2, "a", "y"), (2, "b", "x"), (None, "c", None), (3, None, "x")],
    )


def test_deduplication_shuffles_full_rows_once(stored, large_scale_spark):
    plan = get_physical_plan(
        drop_exact_duplicates(stored([(1, "a")], session=large_scale_spark))
    )
    full_row_shuffles = re.findall(
        r"\) Exchange\nInput \[(\d+)\]: \[row_key#\d+, (?!identity)", plan
    )
    assert len(full_row_shuffles) == 1


def test_empty_input_returns_no_rows(stored):
    assert (
        find_duplicate_groups(stored([])).isEmpty()
        and drop_exact_duplicates(stored([])).isEmpty()
    )


def test_query_matches_reference_sql(standard_spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(standard_spark, sample_dir),
        queries.EXACT_DUPLICATES_SQL,
        sample_dir,
    )
