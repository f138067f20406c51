"""Brute-force reference for conversation repair: search all repairs in order of cost, then audit string."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def get_violation_codes(messages: list[tuple[str, str]]) -> str:
    """Return the first violation code for each (role, text) pair: b (blank), d (duplicate), t (truncated) or - (none)."""
    stripped_texts = [re.sub(r"[\x20\x09-\x0D]", "", text) for _, text in messages]
    return "".join(
        (
            "b"
            if not stripped_texts[i]
            else (
                "d"
                if turn in messages[:i]
                else "-" if stripped_texts[i][-1] in ".!?" else "t"
            )
        )
        for i, turn in enumerate(messages)
    )


def brute_force_repair(messages: list[tuple[str, str]]) -> tuple[int, str, list[tuple]]:
    """Return the best repair's cost, audit string and (role, text, edit) turns. Only the role pattern prunes the search."""
    violations = get_violation_codes(messages)
    queue = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, index, result = heapq.heappop(queue)
        role_codes = "".join(role[:1] or " " for role, _, _ in result)
        if not re.fullmatch("s?(ua)*u?", role_codes) or (index, role_codes) in visited:
            continue
        visited.add((index, role_codes))
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, result
        edits = [(2, "I", 0, [(role, "", "I")]) for role in ("user", "assistant")]
        if index < len(messages):
            edits.append((3, "D", 1, []))
            if violations[index] not in "bd":
                penalty, text = violations[index] == "t", messages[index][1]
                edits += [
                    (2 + penalty, "R", 1, [(role, text, "R")])
                    for role in ("user", "assistant")
                ]
                edits.append((penalty, "K", 1, [(*messages[index], "K")]))
        for edit_cost, edit_code, num_consumed, turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    index + num_consumed,
                    result + turns,
                ),
            )


def brute_force_repair_all(
    rows: list[tuple], expected_ids=()
) -> tuple[list[tuple], list[tuple]]:
    """Return one report per conversation and all repaired turns, given (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    reports = []
    repaired_turns = []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        messages, turn_numbers = [turn[2:] for turn in sorted(turns)], {
            number for is_set, number, _, _ in turns if is_set
        }
        cost, audit, result = brute_force_repair(messages)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(messages)
        )
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text, _ in result).encode()
        ).hexdigest()
        reports.append(
            (
                conv_id,
                gaps,
                *map(get_violation_codes(messages).count, "bdt"),
                illegal_transitions,
                cost,
                audit,
                digest,
            )
        )
        repaired_turns += [
            (conv_id, number, *turn) for number, turn in enumerate(result)
        ]
    return reports, repaired_turns
