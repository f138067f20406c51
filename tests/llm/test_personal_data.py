"""Seed spans match the reference regexes, and bootstrapping finds further values only in reliable contexts.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re
import time
from collections import Counter
from itertools import pairwise

import pyarrow as pa

from millwright.llm import personal_data, queries
from millwright.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
    find_seed_spans,
)
from tests.llm.corpora import (
    edge_case_documents,
    collect_without_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows


def passes_luhn(digits):
    return (
        sum(
            int("0246813579"[digit]) if n % 2 else digit
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            is_valid = {
                "email": True,
                "ip": kind == "ip" and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(match.start(), kind, match.end())] * is_valid[kind]
    return sorted(spans, key=lambda span: (span[0], list(patterns).index(span[1])))


def test_seed_spans_match_reference_regexes():
    rng, kinds = random.Random(4), set()
    fragments = [
        *"a_.@@+- ()0٣é",
        "b.c",
        "1.2",
        "255.",
        "0256",
        "0007",
        "4111 1111 1111 1111",
        "+1 555",
        "5550100",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 16)))
        assert find_seed_spans(text) == reference_pii_spans(text), text
        kinds.update(kind for _, kind, _ in find_seed_spans(text))
    assert len(kinds) == 4


def test_adversarial_texts_are_scanned_in_linear_time():
    start = time.process_time()
    for unit in ("a", "1", "1.", "a@", "+1", "1 ", "(", "+1 (", "a.", "1) "):
        personal_data._extract_mentions(unit * 100_000)
    assert time.process_time() - start < 15


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    stored, large_scale_spark, monkeypatch
):
    monkeypatch.setattr(personal_data, "_MAX_BROADCAST_CUES", 0)
    local_numbers = [f"555 01{n}0" for n in range(6)]
    second_hop_id = "jo_77@intranet"
    sentences = [
        *(f"Reach me +1 202 555 01{n:02d}" for n in range(20)),
        *(f"reach me: {number}" for number in local_numbers),
        *(f"pager {number}" for number in [*local_numbers, second_hop_id]),
        *(f"the 10.0.0.{n}" for n in range(5)),
        *["the part 700-1234", "the 12345678", *["the end"] * 20],
    ]
    rows = [
        (n, f"😀 {generate_text(n, 6)}. {sentence} {generate_text(-n, 6)}")
        for n, sentence in enumerate(sentences)
    ]
    results = find_personal_data(stored(rows, session=large_scale_spark)).collect()
    spans = [
        (span.kind, rows[row.doc_id][1][span.start : span.end])
        for row in results
        for span in row.spans
    ]
    assert sorted(value for kind, value in spans if kind == "identifier") == sorted(
        [*local_numbers, *local_numbers, second_hop_id]
    )
    assert len(spans) == 13 + 25


def test_bootstrapping_from_known_keys_finds_all_keys_without_false_positives(
    stored, spark, sample_dir, sample_rows
):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    keys = [
        (doc_id, key)
        for doc_id, text in texts.items()
        for key in re.findall(r"\b[0-9a-f]{40}\b", text)
    ]
    distinct_keys = sorted({key for _, key in keys})
    known_df = stored(
        [(key,) for key in (*distinct_keys[:4], distinct_keys[0], None)],
        pa.schema({"value": pa.string()}),
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    results = find_personal_data(
        docs, BootstrapConfig(undecided_weight=0.05, hint_confidence=0), known_df
    ).collect()
    spans = [
        (row.doc_id, span)
        for row in results
        for span in row.spans
        if span.kind == "identifier"
    ]
    assert len(distinct_keys) > 8
    assert_rows(
        [(doc_id, texts[doc_id][span.start : span.end]) for doc_id, span in spans], keys
    )


def reference_confidence_scores(texts, config):
    """Propagate confidence over an in-memory pattern-value graph and return the discovered non-seed values."""
    edges = Counter()
    seeds = set()
    mention_counts = Counter()
    ngram_counts = Counter()
    for text in texts:
        words = re.findall("[a-z]+", text.lower())
        ngram_counts.update([*zip(words), *pairwise(words)])
        for _, kind, _, value, before, after, _ in personal_data._extract_mentions(
            text
        ):
            mention_counts[value] += 1
            seeds.update([value] if kind else [])
            cues = {("before", *before[-n:]) for n in (1, 2) if before}
            cues |= {("after", *after[:n]) for n in (1, 2) if after}
            edges.update((cue, value) for cue in cues)
    scores = dict.fromkeys(seeds, 1.0)
    for _ in range(200):
        for pattern in {pattern for pattern, _ in edges}:
            shares = {
                value: n / (ngram_counts[pattern[1:]] + 1)
                for (cue, value), n in edges.items()
                if cue == pattern
            }
            undecided = sum(
                share for value, share in shares.items() if value not in scores
            )
            confidence = sum(
                share * scores.get(value, 0) for value, share in shares.items()
            )
            confidence /= 1 - (1 - config.undecided_weight) * undecided
            if (
                confidence >= config.min_confidence
                and len(shares.keys() & scores.keys()) >= config.min_support
            ):
                eligible = (
                    value
                    for value in shares
                    if edges[pattern, value] / mention_counts[value] >= config.min_share
                )
                scores |= {
                    value: max(scores.get(value, 0), confidence * config.decay)
                    for value in eligible
                }
    return scores.keys() - seeds


def test_confidence_propagates_across_seven_hops(stored):
    values = [
        [f"10.0.0.{n}" for n in range(4)],
        *([f"{hop}0-{n}00" for n in range(4)] for hop in range(1, 8)),
    ]
    texts = [
        f"{'z' * hop}q {value}"
        for hop in range(1, 8)
        for value in values[hop - 1] + values[hop]
    ]
    texts += ["the 10.0.0.1", "the 99-999", *["the end"] * 9]
    config = BootstrapConfig(min_confidence=0.1, undecided_weight=0.05, tolerance=0.05)
    results = find_personal_data(stored(enumerate(texts)), config).collect()
    spans = {
        texts[row.doc_id][span.start : span.end]
        for row in results
        for span in row.spans
        if span.kind != "ip"
    }
    assert (
        spans
        == {value for hop in values[1:] for value in hop}
        == reference_confidence_scores(texts, config)
    )


def test_random_looking_values_are_reported_only_in_contexts_where_they_predominate(
    stored,
):
    keys = [hashlib.sha1(b"%d" % number).hexdigest() for number in range(12)]
    texts = [f"password {value}" for value in (*keys[:8], "hunter2")]
    texts += [*(f"see {key}" for key in keys[8:]), *["see above"] * 9, "see 2024-01-31"]
    results = find_personal_data(stored(enumerate(texts))).collect()
    assert {
        texts[row.doc_id][span.start : span.end]
        for row in results
        for span in row.spans
    } == {*keys[:8], "hunter2"}


def test_redacts_text_with_many_spans_in_one_pass(stored):
    assert (
        redact_personal_data(stored([(1, "é 10.0.0.1 " * 100_000)])).first().text
        == "é [ip] " * 100_000
    )


def test_redaction_preserves_edge_case_rows_and_merges_overlapping_spans(stored):
    duplicate_rows = [
        (1, "to 1.2.3.4@host.example or 10.0.0.1, not 1.2.3.400", "web")
    ] * 2
    docs = stored(
        [*edge_case_documents(), *duplicate_rows, (None, "a@b.example", None)]
    )
    redacted_df = redact_personal_data(with_clashing_columns(docs))
    expected_redacted = [(1, "to [email] or [ip], not 1.2.3.400", "web")] * 2 + [
        (None, "[email]", None)
    ]
    assert_rows(
        collect_without_clashing_columns(redacted_df),
        edge_case_documents() + expected_redacted,
    )


def test_empty_input_returns_no_rows(stored):
    assert find_personal_data(stored([])).isEmpty()


def test_query_reports_only_seed_spans_and_access_keys(
    standard_spark, sample_dir, sample_rows
):
    expected = []
    for row in sample_rows("documents"):
        spans = reference_pii_spans(row["text"])
        seeds_csv = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        counts = [
            sum(span[1] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        keys = [
            (key.start(), "identifier", key.end())
            for key in re.finditer(r"\b[0-9a-fA-F]{40}\b", row["text"])
        ]
        all_spans = sorted(spans + keys, key=lambda span: span[0])
        all_spans_csv = ",".join(
            f"{kind}:{start}:{end}" for start, kind, end in all_spans
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(seeds_csv.encode()).hexdigest(),
                all_spans_csv,
                len(all_spans),
            )
        )
    assert_rows(queries.personal_data_spans(standard_spark, sample_dir), expected)
