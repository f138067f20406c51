"""Test on synthetic turns that each reply is a training target once, with full context, and text cannot inject markers."""

import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql.functions import col, lit, spark_partition_id

from millwright.llm import chat, queries
from millwright.llm.chat import (
    conversation_digests,
    parse_turns,
    build_prefix_target_examples,
    extract_target_text,
)
from tests.llm.corpora import generate_text, uses_python_workers, with_clashing_columns
from tests.support.compare import assert_rows, get_physical_plan

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(stored):
    messages = [
        ("system", "s"),
        ("user", "q1"),
        ("assistant", "a😀1"),
        ("user", "q2"),
        ("assistant", "a2"),
        ("user", "bye"),
    ]
    formatted_turns = [
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    ]
    examples_df = build_prefix_target_examples(
        stored([(7, n, *turn) for n, turn in enumerate(messages)][::-1], TURN_SCHEMA)
    )
    actual = [
        (row.n_turns, row.text, row.text[row.loss_start : row.loss_end])
        for row in examples_df.collect()
    ]
    assert_rows(
        actual,
        [
            (3, "".join(formatted_turns[:3]), "a😀1"),
            (5, "".join(formatted_turns[:5]), "a2"),
        ],
    )
    assert not uses_python_workers(get_physical_plan(examples_df))


def test_control_strings_are_escaped_reversibly(stored):
    rng = random.Random(1)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "$1",
        ">",
        "\\E",
        "",
    ]
    samples = [
        ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(3)]
        for _ in range(300)
    ]
    conversations = [
        [(f"{role}!", question), ("assistant", reply)]
        for role, question, reply in samples
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    examples_df = build_prefix_target_examples(stored(rows, TURN_SCHEMA))
    parsed_rows = examples_df.select(
        "conv_id", "text", parse_turns(col("text")), extract_target_text()
    ).collect()
    assert len(parsed_rows) == len(conversations)
    for conv_id, text, turns, target_text in parsed_rows:
        assert text.count("<|") == 4
        assert (list(map(tuple, turns)), target_text) == (
            conversations[conv_id],
            samples[conv_id][2],
        )


def test_edge_case_rows_round_trip(stored):
    long_text = generate_text(1, 30_000)
    rows = [
        *[(1, None, "assistant", "last"), (1, 0, "user", None), (1, 0, None, "tied")],
        *[(1, 1, "assistant", "twice")] * 2,
        *[
            (2, 0, "user", "no reply"),
            (3, 0, "assistant", None),
            (3, 1, "user", "after"),
        ],
        *[(None, 0, "user", long_text), (None, 1, "assistant", long_text)],
    ]
    expected = {
        1: (
            5,
            "\ntied\nuser\n\nassistant\ntwice\nassistant\ntwice\nassistant\nlast\n",
            "twicetwicelast",
        ),
        2: (1, "user\nno reply\n", ""),
        3: (2, "assistant\n\nuser\nafter\n", ""),
        None: (2, f"user\n{long_text}\nassistant\n{long_text}\n", long_text),
    }

    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turns_df = with_clashing_columns(stored(rows, TURN_SCHEMA)).withColumn(
        "end", lit(0)
    )
    digests_df = conversation_digests(
        build_prefix_target_examples(turns_df, keep_unanswered=True)
    ).drop("formatted_chars")
    assert_rows(
        digests_df,
        [
            (key, n, hash_text(text), len(target), hash_text(target))
            for key, (n, text, target) in expected.items()
        ],
    )


def test_long_conversation_is_expanded_across_partitions(
    stored, large_scale_spark, monkeypatch
):
    rows = [(1, n, ["user", "assistant"][n % 2], f"turn {n}") for n in range(80)] + [
        (2, 0, "assistant", "hi")
    ]
    turns_df = stored(rows, TURN_SCHEMA, large_scale_spark)
    baseline_rows = build_prefix_target_examples(turns_df).collect()
    monkeypatch.setattr(chat, "_CHARS_PER_TASK", 3000)
    partitioned_df = build_prefix_target_examples(turns_df)
    assert_rows(partitioned_df, baseline_rows)
    assert (
        partitioned_df.filter("conv_id = 1")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )
    assert_rows([row[:2] for row in baseline_rows if row.is_last], [(1, 80), (2, 1)])
    assert_rows(chat.round_trip_digests(turns_df), conversation_digests(partitioned_df))


def test_empty_input_returns_no_examples(stored):
    assert conversation_digests(
        build_prefix_target_examples(stored([], TURN_SCHEMA))
    ).isEmpty()


def test_written_examples_match_reference_formatting(
    standard_spark, sample_dir, sample_rows, tmp_path
):
    conversations = defaultdict(list)
    expected_examples = []
    expected_digests = []
    for row in sorted(sample_rows("conversations"), key=lambda row: row["turn"]):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    for conv_id, turns in conversations.items():
        prefixes = list(
            accumulate(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
            )
        )
        example_texts = {
            prefixes[-1],
            *(
                prefix
                for prefix, turn in zip(prefixes, turns, strict=True)
                if turn[0] == "assistant"
            ),
        }
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        target_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, target_text)
        ]
        expected_examples += [(conv_id, text) for text in example_texts]
        expected_digests.append(
            (
                conv_id,
                len(turns),
                hashes[0],
                len(target_text),
                hashes[1],
                sum(map(len, example_texts)),
            )
        )
    assert_rows(
        queries.chat_examples(standard_spark, sample_dir, str(tmp_path / "examples")),
        expected_digests,
    )
    assert_rows(
        standard_spark.read.parquet(str(tmp_path / "examples")).select(
            "conv_id", "text"
        ),
        expected_examples,
    )
