"""Detect personal data (PII) by bootstrapping from seeds (Brin, 1998; Pantel and Pennacchiotti, 2006).

The *seeds* are well-formed email addresses, IP addresses, card numbers and phone numbers, plus any identifiers supplied
by the caller. Their context words are *patterns*, such as `call me _`. Anything else that looks like an identifier is a
*candidate*. Confidence propagates over a bipartite graph of patterns and values: a pattern is trusted if most of its
occurrences in the corpus are next to trusted values, and a candidate is trusted if enough of its mentions occur in
trusted patterns. Values accepted in one iteration raise the confidence of further patterns in the next.

Secrets have no fixed format but have high entropy. So do checksums, so a high-entropy candidate is only a *hint*: it
contributes confidence to its patterns like a seed, but is reported only if it occurs in a trusted pattern.
"""

import logging
import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_zip,
    arrow_udf,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    nullifzero,
    regexp_extract_all,
    signum,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from millwright.llm.corpus import row_key, text_or_empty, record_struct
from millwright.operators.frames import union_by_name, with_columns_evaluated_once
from millwright.operators.joins import join_lookup, materialize_if_large
from millwright.sources.scratch import materialize, write_scratch

logger = logging.getLogger(__name__)

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"

# Seed regexes, written to run in linear time on any input.
_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A candidate is a token containing a digit or an at sign. It extends across single spaces as long as digits follow.
_CANDIDATE = re.compile(
    r"(?<![\w@.+%/:()-])(?=[\w.+%/:()-]*?[0-9@])[\w@.+%/:()-]++(?:(?<=[0-9)]) \(?[0-9][\w./()-]*+)*+"
)
_MIN_CANDIDATE_CHARS = 6
_MAY_HOLD_MENTIONS = "[0-9@]"

# A secret key is a long alphanumeric string with frequent letter-to-digit transitions and high entropy per character.
_KEY = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_LETTER_BEFORE_DIGIT = re.compile(r"[A-Za-z][0-9]")
_MIN_KEY_CHANGES = 3
_MIN_KEY_BITS = 3.0

# Match a run of letters, in Spark and Python regex syntax respectively.
_CUE_WORD = r"\p{L}+"
_LETTERS = re.compile(r"[^\W\d_]+")
_MAX_BROADCAST_CUES = 1_000_000
_MENTIONS = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "kind": pa.string(),
            "end": pa.int64(),
            "value": pa.string(),
            "before": pa.list_(pa.string()),
            "after": pa.list_(pa.string()),
            "is_hint": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting patterns and candidates.

    A pattern needs `min_support` distinct trusted values and a mean value confidence of at least `min_confidence`. A
    candidate needs `min_share` of its mentions in a single trusted pattern, and gets that pattern's confidence times
    `decay`, so confidence decreases with distance from the seeds. Hints start at `hint_confidence`. Iteration stops
    when no value is added and the mean confidence increases by at most `tolerance`.

    In a pattern's mean, occurrences with a not-yet-trusted candidate have weight `undecided_weight` and all others
    have weight 1. Lower it when the seeds cover only a few examples of their kind.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_share: float = 0.2
    decay: float = 0.95
    hint_confidence: float = 0.8
    tolerance: float = 0.001
    undecided_weight: float = 1.0


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    known_values: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, `row_key` and `spans` (an array of `start`, `kind` and `end`) for each input row.

    Offsets are in code points, end exclusive. Spans are sorted by start, then in `SEED_KINDS` order. Seeds of different
    kinds may overlap; discovered spans have the kind `identifier` and never overlap another span. Null and empty texts
    have no spans, duplicate rows get identical spans, and empty input returns no rows.

    `known_values` supplies extra seeds in its `value` column, such as employee ids or leaked keys. They are reported
    as identifiers wherever they match an entire candidate: at least six characters, including a digit or an at sign.
    """
    extract_mentions_udf = arrow_udf(
        _extract_mentions_batch, from_arrow_type(_MENTIONS)
    )
    prefiltered_text = when(col("text").rlike(_MAY_HOLD_MENTIONS), col("text"))
    extracted = docs.select(
        row_key().alias("row_key"),
        extract_mentions_udf(prefiltered_text).alias("mentions"),
    )
    doc_mentions = materialize(
        extracted.withColumn("row_no", monotonically_increasing_id())
    )

    mentions = doc_mentions.select("row_no", inline("mentions"))
    trusted = _get_trusted_values(mentions, docs, settings, known_values)
    discovered = (
        join_lookup(
            mentions.where(col("kind").isNull()),
            trusted,
            ["value"],
            "left_semi",
            row_id="row_no",
        )
        .groupBy("row_no")
        .agg(
            collect_list(
                struct("start", lit(DISCOVERED_KIND).alias("kind"), "end")
            ).alias("discovered")
        )
    )
    seeds = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda seed: seed.dropFields("value", "before", "after", "is_hint"),
    )
    # The sort is stable, so seeds with the same start keep their existing order.
    spans = array_sort(
        concat(seeds, coalesce("discovered", array())),
        lambda left, right: signum(left["start"] - right["start"]).cast("int"),
    )
    joined = join_lookup(
        doc_mentions,
        materialize_if_large(discovered),
        ["row_no"],
        "left",
        hot_hashes=[],
    )
    return joined.select("row_key.doc_id", "row_key", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    known_values: DataFrame | None = None,
) -> DataFrame:
    """Replace each span, or chain of overlapping spans, in `text` with `[kind]`, preserving all rows and columns."""
    doc_spans = (
        find_personal_data(docs, settings, known_values)
        .where(size("spans") > 0)
        .select("row_key", "spans")
        .distinct()
    )
    records = join_lookup(
        docs.select(row_key().alias("row_key"), record_struct()),
        materialize_if_large(doc_spans),
        ["row_key"],
        "left",
    )
    text = col("record.text")
    redacted = coalesce(
        arrow_udf(_redact_texts, "string")(when(isnotnull("spans"), text), "spans"),
        text,
    )
    return records.select(
        col("record").withField("text", redacted).alias("record")
    ).select("record.*")


def discover_identifiers(
    mentions: DataFrame, docs: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Iterate to convergence and return each trusted candidate `value` with its `confidence` and best `pattern`."""
    edges = _build_pattern_value_graph(mentions, docs, settings.min_support)
    candidates = edges.where(~col("is_seed"))
    trusted = candidates.limit(0).select(
        "value", lit(0.0).alias("confidence"), "pattern"
    )
    prior = when(col("is_seed"), 1.0).when(
        col("is_hint"), nullifzero(lit(settings.hint_confidence))
    )
    value_confidence = greatest(prior, "confidence")
    share = col("pattern_share")
    total_weight = 1 - (1 - settings.undecided_weight) * F.sum(
        when(value_confidence.isNull(), share).otherwise(0.0)
    )
    trusted_count, total_confidence = 0, 0.0
    for iteration in count(1):
        trusted_patterns = (
            join_lookup(
                edges, trusted.drop("pattern"), ["value"], "left", row_id="pattern"
            )
            .groupBy("pattern")
            .agg(
                (F.sum(value_confidence * share) / total_weight).alias("confidence"),
                F.count(value_confidence).alias("support"),
            )
            .where(
                (col("confidence") >= settings.min_confidence)
                & (col("support") >= settings.min_support)
            )
        )
        eligible = candidates.where(col("value_share") >= settings.min_share)
        scored = join_lookup(
            eligible, materialize(trusted_patterns), ["pattern"], row_id="value"
        )
        checkpoint = write_scratch(
            union_by_name(
                trusted,
                scored.withColumn("confidence", col("confidence") * settings.decay),
            )
            .groupBy("value")
            .agg(F.max(struct("confidence", "pattern")).alias("best"))
            .select("value", "best.*"),
            confidence=coalesce(F.sum("confidence"), lit(0.0)),
        )
        trusted = checkpoint.rows
        confidence_gain = checkpoint.figures["confidence"] - total_confidence
        if (
            checkpoint.count == trusted_count
            and confidence_gain <= settings.tolerance * trusted_count
        ):
            logger.info(
                "%d identifiers were discovered in %d passes", trusted_count, iteration
            )
            return trusted
        trusted_count = checkpoint.count
        total_confidence = checkpoint.figures["confidence"]


def find_seed_spans(text: str) -> list[tuple[int, str, int]]:
    """Return (start, kind, end) for each seed kind's leftmost non-overlapping matches, excluding invalid ones."""
    spans = [(start, "email", end) for start, end in _find_emails(text)]
    for kind, regex, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (match.start(), kind, match.end())
            for match in regex.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span[0])


def _get_trusted_values(
    mentions: DataFrame,
    docs: DataFrame,
    settings: BootstrapConfig,
    known_values: DataFrame | None,
) -> DataFrame:
    """Return every known or discovered `value`."""
    if known_values is None:
        return discover_identifiers(mentions, docs, settings).select("value")
    known_lookup = materialize(
        known_values.select(
            col("value").cast("string"), lit(DISCOVERED_KIND).alias("known")
        ).distinct()
    )
    joined = join_lookup(mentions, known_lookup, ["value"], "left", row_id="row_no")
    seeded = joined.withColumn("kind", coalesce("kind", "known"))
    return union_by_name(
        known_lookup, discover_identifiers(seeded, docs, settings)
    ).select("value")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > prev_end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            prev_end = domain.end()
            yield start, prev_end


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def _extract_mentions(text: str) -> list[tuple]:
    """Return the seed mentions in `text`, followed by the candidates (kind `None`) that do not overlap a seed."""
    spans = find_seed_spans(text)
    seed_mask = bytearray(len(text))
    for start, _, end in spans:
        seed_mask[start:end] = b"\x01" * (end - start)
    for match in _CANDIDATE.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".:/%-"))
        if end - start >= _MIN_CANDIDATE_CHARS and seed_mask.find(1, start, end) < 0:
            spans.append((start, None, end))
    # A mention's context is up to two words on each side, stopping at the adjacent mentions.
    mentions = {}
    sorted_spans = sorted(spans, key=lambda span: span[0])
    ends = [0, *(span[2] for span in sorted_spans)]
    starts = [*(span[0] for span in sorted_spans), len(text)]
    gap_words = (
        [
            _LETTERS.findall(text, end, start)
            for end, start in zip(ends, starts, strict=True)
        ]
        if spans
        else []
    )
    for (start, kind, end), before, after in zip(
        sorted_spans, gap_words, gap_words[1:], strict=False
    ):
        value = text[start:end]
        mentions[start, kind, end] = (
            start,
            kind,
            end,
            value,
            before[-2:],
            after[:2],
            _has_high_entropy(value),
        )
    return [mentions[span] for span in spans]


def _has_high_entropy(value: str) -> bool:
    if (
        not _KEY.fullmatch(value)
        or len(_LETTER_BEFORE_DIGIT.findall(value)) < _MIN_KEY_CHANGES
    ):
        return False
    return sum(
        n * math.log2(len(value) / n) for n in Counter(value).values()
    ) >= _MIN_KEY_BITS * len(value)


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str | None, text_spans: list[dict] | None) -> str | None:
        parts, cursor = [], 0
        for span in text_spans or ():
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
            cursor = max(cursor, span["end"])
        return text and "".join([*parts, text[cursor:]])

    return pa.array(map(redact, texts.to_pylist(), spans.to_pylist()), pa.string())


def _extract_mentions_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_extract_mentions(text.as_py()) if text.is_valid else [] for text in texts],
        _MENTIONS,
    )


def _extract_cue_words(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_CUE_WORD), 0)


def _build_pattern_value_graph(
    mentions: DataFrame, docs: DataFrame, min_support: int
) -> DataFrame:
    """Return the (`pattern`, `value`) edges, each with its share of the pattern's and the value's occurrences.

    A pattern is one or two *cue* words immediately before or after the value. Patterns are dropped if they have too
    few distinct values to ever be trusted, or no candidates to discover.
    """
    before, after = (
        transform(side, lambda word: lower(word)) for side in ("before", "after")
    )
    cues_by_template = {
        "%s _": [
            try_element_at(before, lit(-1)),
            _bigram(*(try_element_at(before, lit(n)) for n in (-2, -1))),
        ],
        "_ %s": [get(after, 0), _bigram(get(after, 0), get(after, 1))],
    }
    patterns = [
        struct(format_string(template, cue).alias("pattern"), cue.alias("cue"))
        for template, cues in cues_by_template.items()
        for cue in cues
    ]
    edges = materialize(
        mentions.select("value", "kind", "is_hint", inline(array(*patterns)))
        .where(col("cue").isNotNull())
        .groupBy("pattern", xxhash64("cue").alias("cue"), "value", "is_hint")
        .agg(
            F.count("*").alias("mentions"),
            bool_and(col("kind").isNotNull()).alias("is_seed"),
        )
    )
    eligible_patterns = write_scratch(
        edges.groupBy("pattern", "cue")
        .agg(
            F.count("*").alias("values"),
            F.sum("mentions").alias("filled"),
            bool_and("is_seed").alias("only_seeds"),
        )
        .where((col("values") >= min_support) & ~col("only_seeds"))
    )
    with_cue_counts = eligible_patterns.rows.join(
        _count_cues(
            docs, eligible_patterns.rows.select("cue"), eligible_patterns.count
        ),
        "cue",
        "left",
    )
    pattern_counts = materialize(
        with_cue_counts.select("pattern", greatest("count", "filled").alias("uses"))
    )
    value_counts = materialize_if_large(
        mentions.where(col("kind").isNull()).groupBy("value").count()
    )
    eligible_edges = join_lookup(edges, pattern_counts, ["pattern"], row_id="value")
    return materialize(
        join_lookup(
            eligible_edges, value_counts, ["value"], "left", row_id="pattern"
        ).select(
            "pattern",
            "value",
            "is_seed",
            "is_hint",
            # Smooth the denominator by one so that rare patterns cannot reach full confidence.
            (col("mentions") / (col("uses") + 1)).alias("pattern_share"),
            (col("mentions") / col("count")).alias("value_share"),
        )
    )


def _bigram(first: Column | str, second: Column | str) -> Column:
    return concat(first, lit(" "), second)


def _count_cues(docs: DataFrame, cues: DataFrame, cue_count: int) -> DataFrame:
    """Count occurrences of the hashed `cues` across the corpus, regardless of context.

    If there are too many cues to broadcast, all unigrams and bigrams are counted.
    """
    words = with_columns_evaluated_once(
        docs.select("text"), words=_extract_cue_words(text_or_empty())
    )
    word_pairs = arrays_zip(
        col("words").alias("word"), F.slice("words", 2, size("words")).alias("next")
    )
    ngram_hashes = array(xxhash64("word"), xxhash64(_bigram("word", "next")))
    hashes = words.select(inline(word_pairs)).select(explode(ngram_hashes).alias("cue"))
    if cue_count <= _MAX_BROADCAST_CUES:
        hashes = hashes.join(broadcast(cues), "cue", "left_semi")
    return hashes.groupBy("cue").count()
