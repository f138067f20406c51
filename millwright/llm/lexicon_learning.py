"""Learn the terms, weights, exceptions and calibration of a toxicity lexicon from labelled documents.

Spark counts the toxic and non-toxic examples containing each word and word prefix, then computes the standalone
log-likelihood gain of those associated with toxicity. Terms that beat chance go through greedy forward selection, which
repeatedly adds the best term at its best weight. A word that only co-occurs with an insult has no marginal gain once
the insult has been selected.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    map_from_entries,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millwright.llm.arrays import slice_text_batches
from millwright.llm.corpus import sample_labelled_documents
from millwright.llm.toxicity import Lexicon, Matcher, count_words
from millwright.operators.frames import union_by_name
from millwright.sources.scratch import materialize, write_scratch

MAX_EXAMPLES = 30_000

# Common English insults and benign phrases containing them, used as a seed for corpora with few or no labels.
_INSULTS = (
    "asshole* bastard* bitch* cretin* dickhead* dimwit* dumbass* fuck* halfwit* idiot* imbecil* jackass* jerk loser* "
    "lowlife* moron* nitwit* scum* shithead* slut* stupid* twat* wanker* whore*"
)
_BENIGN_PHRASES = (
    "bastard file",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
)
SEED_LEXICON = Lexicon(dict.fromkeys(_INSULTS.split(), 0.8), frozenset(_BENIGN_PHRASES))

_STEM_LENGTHS = range(3, 11)
_MIN_SUPPORT = 3
# A candidate term's precision must close at least this fraction of the gap between the toxic base rate and 1.
_MIN_TERM_PRECISION = 0.25
_MIN_EXCEPTION_PRECISION = 0.95
_WEIGHTS = (0.0, 0.1, 0.2, 0.35, 0.6, 1.0)
# Log-likelihood gain required to change the weight of a term already known to be predictive.
_SMALL_GAIN = 1
_CHANCE_GAIN_MULTIPLIER = 3
_MIN_CANDIDATE_COUNT = 1000
_LENGTH_EXPONENTS = (0.5, 0.25, 0.75, 1.0)
_SLICE_BYTES = 4 << 20


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend and reweight `seed_lexicon` by fitting `labels.toxic` on at most `max_examples` labelled documents.

    Duplicate texts count as one example. If there are no examples, `seed_lexicon` is returned unchanged.
    """
    sample = write_scratch(
        sample_labelled_documents(docs, labels, "toxic", max_examples).distinct(),
        toxic=count_if("label"),
    )
    examples = sample.rows
    toxic_rate = sample.figures["toxic"] / max(sample.count, 1)
    min_precision = toxic_rate + _MIN_TERM_PRECISION * (1 - toxic_rate)
    candidates = {
        *seed_lexicon.weights,
        *_find_predictive_entries(
            examples, True, min_precision, _extract_words_and_stems, ()
        ),
    }
    benign_phrases = _find_predictive_entries(
        examples, False, _MIN_EXCEPTION_PRECISION, _extract_context_phrases, candidates
    )
    exceptions = seed_lexicon.exceptions | (set(benign_phrases) - candidates)

    schema = "label boolean, words bigint, draw bigint, terms map<string, bigint>"
    hashed = examples.withColumn("draw", xxhash64("text"))
    matched = materialize(
        hashed.mapInArrow(partial(_match_terms, candidates, exceptions), schema)
    )
    # Scores are probabilities derived from odds. The baseline odds are a fraction of the corpus's toxic rate.
    base_odds = (sample.figures["toxic"] + 1) / (sample.count + 1) / 3
    # The best of n uninformative terms gains about log n by chance.
    chance_gain = math.log(len(candidates) + _MIN_CANDIDATE_COUNT)
    gains = _single_term_gains(matched, seed_lexicon, base_odds)
    informative_terms = materialize(
        gains.filter(
            (col("gain") > chance_gain) | col("term").isin(*seed_lexicon.weights)
        )
    )
    rows = (
        _filter_term_counts(matched, informative_terms)
        .orderBy("draw", "label")
        .limit(max_examples)
        .collect()
    )
    weights = _fit_weights(
        rows, seed_lexicon, base_odds, dict(informative_terms.collect()), chance_gain
    )
    matcher = Matcher(weights)
    relevant_exceptions = frozenset(
        phrase for phrase in exceptions if matcher.hits(matcher.fold(phrase))
    )
    return _calibrate_lexicon(
        replace(seed_lexicon, weights=weights, exceptions=relevant_exceptions), rows
    )


def _find_predictive_entries(
    examples: DataFrame,
    label: bool,
    min_precision: float,
    extract: Callable,
    terms: Iterable[str],
) -> list[str]:
    """Return the entries found by `extract` that meet the minimum support and precision for `label`."""
    counts = examples.mapInArrow(
        partial(_count_entries, extract, terms),
        "entry string, label boolean, examples bigint",
    )
    totals = counts.groupBy("entry").agg(
        F.sum(when(col("label") == label, col("examples"))).alias("support"),
        F.sum("examples").alias("examples"),
    )
    predictive = totals.filter(
        col("support") >= greatest(lit(_MIN_SUPPORT), col("examples") * min_precision)
    )
    return [row.entry for row in predictive.select("entry").collect()]


def _single_term_gains(
    matched: DataFrame, seed_lexicon: Lexicon, base_odds: float
) -> DataFrame:
    """Compute the log-likelihood `gain` of each `term` on its own, at its best weight."""
    hits = matched.select("label", "words", explode("terms").alias("term", "count"))
    odds_per_weight = col("count") / (
        seed_lexicon.midpoint
        * greatest("words", lit(1)) ** seed_lexicon.length_exponent
    )

    def compute_gain(weight: float) -> Column:
        odds_delta = weight * odds_per_weight
        return F.sum(
            col("label").cast("int") * log1p(odds_delta / base_odds)
            - log1p(odds_delta / (1 + base_odds))
        )

    return hits.groupBy("term").agg(
        F.round(greatest(*map(compute_gain, _WEIGHTS)), 6).alias("gain")
    )


def _filter_term_counts(matched: DataFrame, informative_terms: DataFrame) -> DataFrame:
    """Restrict each matched example's term counts to `informative_terms`."""
    key_cols = ["draw", "label", "words"]
    hits = matched.select(*key_cols, explode("terms").alias("term", "count")).join(
        informative_terms, "term", "left_semi"
    )
    entries = union_by_name(
        hits.select(*key_cols, struct("term", "count").alias("entry")),
        matched.select(*key_cols),
    )
    return entries.groupBy(*key_cols).agg(
        map_from_entries(sort_array(collect_set("entry"))).alias("terms")
    )


def _count_entries(
    extract: Callable, terms: Iterable[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = Matcher(terms)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        counts = defaultdict(Counter)
        for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
            counts[label].update(extract(matcher, matcher.fold(text.as_py())))
        for label, counter in counts.items():
            if counter:
                entries = list(counter)
                example_counts = list(counter.values())
                yield pa.record_batch(
                    {
                        "entry": entries,
                        "label": [label] * len(entries),
                        "examples": example_counts,
                    }
                )


def _extract_words_and_stems(_: Matcher, folded: str) -> set[str]:
    words = set(folded.split())
    return words | {
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }


def _extract_context_phrases(matcher: Matcher, folded: str) -> set[str]:
    """Return each matched word and the bigrams it forms with the previous and next words."""
    phrases = set()
    for start, _ in matcher.hits(folded):
        end = folded.index(" ", start + 1)
        prev_space = folded.rfind(" ", 0, start)
        next_space = folded.find(" ", end + 1)
        phrases.update(
            (
                folded[start:end].strip(),
                folded[prev_space + 1 : end].strip(),
                folded[start:next_space].strip(),
            )
        )
    return phrases


def _match_terms(
    terms: set[str], exceptions: set[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = Matcher(terms, exceptions)
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        texts = [matcher.fold(text) for text in batch["text"].to_pylist()]
        counts = [Counter(term for _, term in matcher.hits(text)) for text in texts]
        term_counts = pa.array(counts, pa.map_(pa.string(), pa.int64()))
        word_counts = list(map(count_words, texts))
        yield pa.record_batch(
            {
                "label": batch["label"],
                "words": word_counts,
                "draw": batch["draw"],
                "terms": term_counts,
            }
        )


def _fit_weights(
    rows: list[Row],
    seed_lexicon: Lexicon,
    base_odds: float,
    standalone_gains: dict[str, float],
    chance_gain: float,
) -> dict[str, float]:
    """Reweight the seed terms, then greedily add terms whose gain exceeds what chance would explain."""
    is_toxic = np.array([row.label for row in rows], bool)
    odds = np.full(len(rows), base_odds)
    occurrences = defaultdict(list)
    for index, row in enumerate(rows):
        for term, count in row.terms.items():
            occurrences[term].append((index, count))
    postings = {term: np.array(pairs).T for term, pairs in occurrences.items()}
    odds_per_weight = 1 / (
        seed_lexicon.midpoint
        * np.maximum([row.words for row in rows], 1) ** seed_lexicon.length_exponent
    )

    def compute_gain(term: str, weight: float) -> float:
        """Return the log-likelihood gain from adding `term` at `weight`."""
        indices, counts = postings[term]
        odds_delta = weight * counts * odds_per_weight[indices]
        return (
            is_toxic[indices] * np.log1p(odds_delta / odds[indices])
            - np.log1p(odds_delta / (1 + odds[indices]))
        ).sum()

    def maximize_gain(term: str) -> tuple[float, float]:
        return max((compute_gain(term, weight), weight) for weight in _WEIGHTS)

    def add_term(term: str, weight: float) -> None:
        indices, counts = postings[term]
        odds[indices] += weight * counts * odds_per_weight[indices]
        weights[term] = weight

    weights = dict(seed_lexicon.weights)
    for term in sorted(weights.keys() & postings.keys()):
        best_gain, weight = maximize_gain(term)
        add_term(
            term,
            (
                weight
                if best_gain > compute_gain(term, weights[term]) + _SMALL_GAIN
                else weights[term]
            ),
        )

    # A term whose standalone gain is far above chance is unlikely to be spurious, so a small marginal gain is enough.
    # Lazy greedy selection: gains usually decrease as terms are added, so only the top candidate is re-evaluated.
    queue = sorted(
        (-standalone_gains[term], -len(term), term)
        for term in (standalone_gains.keys() & postings.keys()) - weights.keys()
    )
    while queue:
        *_, term = heapq.heappop(queue)
        best_gain, weight = maximize_gain(term)
        min_gain = (
            _SMALL_GAIN
            if standalone_gains[term] > _CHANCE_GAIN_MULTIPLIER * chance_gain
            else chance_gain
        )
        if best_gain <= min_gain or any(
            _terms_overlap(term, selected)
            for selected in weights
            if weights[selected] == 1
        ):
            continue
        if queue and best_gain < -queue[0][0]:
            heapq.heappush(queue, (-best_gain, -len(term), term))
        else:
            add_term(term, weight)
    return {term: weight for term, weight in weights.items() if weight}


def _terms_overlap(term: str, other: str) -> bool:
    """Return whether either term is a wildcard stem that matches the other."""
    pairs = (term, other), (other, term)
    return any(
        longer.startswith(stem[:-1]) for longer, stem in pairs if stem.endswith("*")
    )


def _calibrate_lexicon(lexicon: Lexicon, rows: list[Row]) -> Lexicon:
    """Tune the length exponent and midpoint to minimize classification errors on examples that contain a term."""
    weights = np.array(
        [
            sum(lexicon.weights.get(term, 0.0) * n for term, n in row.terms.items())
            for row in rows
        ]
    )
    word_counts = np.array([row.words for row in rows])[weights > 0]
    is_toxic = np.array([row.label for row in rows], bool)[weights > 0]
    if not is_toxic.any():
        return lexicon

    def fit_midpoint(exponent: float) -> tuple[int, Lexicon]:
        density = weights[weights > 0] / word_counts**exponent
        unique_densities = np.unique(density)
        # Candidate thresholds are the geometric means of adjacent densities, plus one well below the minimum.
        midpoints = np.sqrt(
            unique_densities
            * np.concatenate([[unique_densities[0] / 4], unique_densities[:-1]])
        )
        false_negatives = np.searchsorted(np.sort(density[is_toxic]), midpoints)
        false_positives = (~is_toxic).sum() - np.searchsorted(
            np.sort(density[~is_toxic]), midpoints
        )
        best_idx = (false_negatives + false_positives).argmin()
        fitted = replace(
            lexicon, length_exponent=exponent, midpoint=float(midpoints[best_idx])
        )
        return false_negatives[best_idx] + false_positives[best_idx], fitted

    return min(map(fit_midpoint, _LENGTH_EXPONENTS), key=lambda result: result[0])[1]
