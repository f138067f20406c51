"""Test conversation repair against a brute-force search, using synthetic, deliberately malformed conversations."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from millwright.llm.chat_repair import (
    SEGMENT_TURNS,
    repair_conversations,
    repair_report,
)
from millwright.llm.edit_paths import Edge, find_shortest_paths, plan_repair
from tests.llm.conversations import (
    TURN_SCHEMA,
    get_violation_codes,
    brute_force_repair,
    brute_force_repair_all,
)
from tests.llm.corpora import with_clashing_columns
from tests.support.compare import assert_rows, get_physical_plan


def broken_conversations():
    rng, rows = random.Random(3), []
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "\n",
        "𝒳",
        "",
        None,
    ]
    endings = [".", "!", "?", ". \t\r\n\v\f", "", ".\xa0", "。"]
    for conv_id in [None, *range(120)]:
        for i in range(rng.choice([1, 2, 3, 5, 8, 30])):
            text = rng.choice(
                [f"{rng.randrange(40)}é{rng.choice(endings)}"] * 8
                + ["Same.", "", " \n", None]
            )
            turn = rng.choice([i] * 8 + [None, i - 1, 3 * i])
            rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return rows + [
        (-1, 0, "user", "long " * 200_000),
        (-2, None, None, None),
        *[(-3, 1, "user", "Again.")] * 25,
    ]


def test_short_conversation_repairs_minimize_cost_then_audit_string():
    turn_templates = list(
        product(["system", "user", "assistant", "tool"], ["%d.", "%d", ""])
    )
    for size in range(5):
        for pattern in random.Random(size).sample(
            list(product(turn_templates, repeat=size)),
            min(len(turn_templates) ** size, 2000),
        ):
            messages = [
                (role, text and text % i) for i, (role, text) in enumerate(pattern)
            ]
            plan = plan_repair(
                "".join(role[0] for role, _ in messages), get_violation_codes(messages)
            )
            assert plan[:2] == brute_force_repair(messages)[:2], messages


def test_shortest_paths_rank_by_cost_then_lexicographic_audit():
    assert find_shortest_paths([[Edge(0, 1, 2, 1), Edge(0, 1, 1, 4)]], 0) == {
        1: (1, [4])
    }
    assert find_shortest_paths(
        [[Edge(0, 0, 0, 3)], [Edge(0, 1, 0, 1), Edge(0, 1)]], 0
    ) == {1: (0, [3])}
    equal_cost_layers = [
        [Edge(0, 0), Edge(0, 2, 1, 2)],
        [Edge(0, 1, 1, 3), Edge(2, 1, 0, 3)],
    ]
    assert find_shortest_paths(equal_cost_layers, 0) == {1: (1, [2, 3])}


@pytest.mark.parametrize("segment_turns", [SEGMENT_TURNS, 4, 1])
def test_repairs_match_brute_force_for_any_segment_size(
    stored, large_scale_spark, segment_turns
):
    rows = broken_conversations()
    turns_df = with_clashing_columns(
        stored(rows, TURN_SCHEMA, large_scale_spark)
    ).withColumn("segment", lit("mine"))
    expected_ids_df = stored(
        [(5,), (500,), (500,), (-3,)], TURN_SCHEMA, large_scale_spark
    )
    expected_reports, expected_turns = brute_force_repair_all(rows, [500])
    assert_rows(
        repair_report(turns_df, expected_ids_df, segment_turns), expected_reports
    )
    assert_rows(repair_conversations(turns_df, segment_turns), expected_turns)


def test_report_matches_hand_computed_example(stored):
    turns = [
        (0, "system", "Be kind."),
        (1, "user", "Hi"),
        (1, "user", "Hi"),
        (4, "user", "Well?"),
        (5, "user", " "),
    ]
    turns_df = stored([(7, *turn) for turn in turns], TURN_SCHEMA)
    digest = hashlib.sha256(b"system:Be kind.\nuser:Hi\nassistant:Well?").hexdigest()
    assert_rows(repair_report(turns_df), [(7, 2, 1, 1, 1, 3, 9, "KKDRD", digest)])


def test_short_conversations_are_shuffled_once(stored):
    assert (
        get_physical_plan(
            repair_report(stored([(1, 0, "user", "Hi.")], TURN_SCHEMA))
        ).count(") Exchange")
        == 1
    )


def test_long_conversation_is_repaired_across_partitions(stored, large_scale_spark):
    rows = [
        (1, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(6000) if i != 3001
    ]
    repaired_df = repair_conversations(
        stored(rows, TURN_SCHEMA, large_scale_spark), 100
    )
    turns = repaired_df.withColumn("task", spark_partition_id()).collect()
    assert_rows([turn[:4] for turn in turns], [*rows, (1, 3001, "assistant", "")])
    assert len({turn.task for turn in turns}) == 3


def test_empty_input_returns_no_rows(stored):
    assert (
        repair_report(stored([], TURN_SCHEMA)).collect()
        == repair_conversations(stored([], TURN_SCHEMA)).collect()
        == []
    )
