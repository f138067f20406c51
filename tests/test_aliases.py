"""Tests for fuzzy matching and alias chain resolution against brute-force results."""

from itertools import combinations, product
from random import Random

import pytest

from millwright.operators.aliases import resolve_chains
from millwright.operators.spelling import find_near_duplicate_texts, find_similar_labels
from tests.support.compare import assert_rows
from tests.support.tables import arrow_table, order


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(text: str, rng: Random) -> str:
    for _ in range(rng.randint(0, 3)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "a", "ø", "\U0001f527"])
            + text[index + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "block_comparisons", [pytest.param(30, marks=pytest.mark.exhaustive), 600, 10**6]
)
def test_splitting_oversized_blocks_preserves_all_pairs(spark, block_comparisons):
    rng = Random(5)
    texts = {
        "".join(letters)
        for length in range(5)
        for letters in product("aø", repeat=length)
    }
    texts |= {
        add_typos(text, rng)
        for text in ("esteira central", "esteira lateral", "forno") * 60
    }
    texts_df = spark.createDataFrame(
        arrow_table([{"text": text} for text in texts], "text string")
    )
    matches_df = find_near_duplicate_texts(texts_df, block_comparisons)
    pairs = [(*pair, edit_distance(*pair)) for pair in combinations(sorted(texts), 2)]
    assert_rows(
        [(*sorted(row[:2]), row.distance) for row in matches_df.collect()],
        [pair for pair in pairs if pair[2] <= 2],
    )


def test_label_matching_ignores_case_accents_and_whitespace_but_not_digits(tables):
    labels = [
        "FÔRNO 1",
        "FÔRNO 1",
        " fôrno\xa0 1",
        "FORNO 2",
        "FORNO 01",
        "FØRNO1",
        None,
    ]
    orders_df = tables(
        "work_orders", [order(i, asset_label=label) for i, label in enumerate(labels)]
    )
    expected = [
        (labels[2], "FÔRNO 1", 0, 1, 2),
        (labels[2], "FØRNO1", 2, 1, 1),
        ("FÔRNO 1", "FØRNO1", 2, 2, 1),
    ]
    assert_rows(find_similar_labels(orders_df), expected)


def test_resolves_long_chain_and_detects_long_cycle(tables):
    edges = [(f"a{step}", f"a{step + 1}") for step in range(130)]
    edges += [(f"c{step}", f"c{(step + 1) % 64}") for step in range(64)]
    rows = [
        {
            "asset_label": a,
            "standard_label": b,
            "map_version": 1,
            "review_status": "APROVADO",
        }
        for a, b in edges
    ]
    expected = [(f"a{step}", "a130", 130 - step, False) for step in range(130)]
    expected += [(f"c{step}", None, None, True) for step in range(64)]
    assert_rows(resolve_chains(tables("label_aliases", rows)), expected)
