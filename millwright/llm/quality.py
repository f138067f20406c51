"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Every statistic is an array expression on the document's own row and every rule is a branch of one CASE expression, so
evaluating a corpus takes a single scan with no shuffle. Each rejected document records the rule that rejected it.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from millwright.llm.corpus import (
    WORD,
    sample_labelled_documents,
    let,
    text_or_empty,
    record_struct,
)
from millwright.llm.decision_list import DecisionList, learn_decision_list
from millwright.operators.frames import with_columns_evaluated_once

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

# Character classes to count. A mark is any character other than a letter, a digit or whitespace.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_marks": r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules that reject documents whose `labels.quality` is 0, from at most `max_examples` labelled documents.

    Training uses only documents that pass the fixed rules, since the learned rules apply to no others. Unless both
    classes are present, the decision list is empty and rejects nothing.
    """
    sample = sample_labelled_documents(docs, labels, "quality", max_examples)
    counts_df = with_columns_evaluated_once(
        sample, counts=text_counts(col("text"))
    ).filter(_fixed_rejection_reason(col("counts")).isNull())
    statistics = text_statistics(col("counts"))
    feature_cols = [value.alias(name) for name, value in statistics.items()]
    shuffled_df = counts_df.select(
        xxhash64("text").alias("draw"), "label", *feature_cols
    ).orderBy("draw", "label")
    rows = shuffled_df.limit(max_examples).collect()
    features = {
        name: np.array([row[name] for row in rows], float) for name in statistics
    }
    return learn_decision_list(
        features, np.array([not row.label for row in rows], bool)
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return `doc_id`, the `text_counts` fields, `base_failed`, `kept` and `rejected_by` for each input row.

    The fixed rules apply first: a document fails if it has fewer than 50 words, or if over half of its words are in
    repeated trigrams. Null and empty texts therefore fail, with all counts zero. Empty input returns no rows.
    """
    counts_df = with_columns_evaluated_once(
        docs.select("doc_id", "text"), counts=text_counts(text_or_empty())
    )
    rejected_by = _rejection_reason(col("counts"), rules)
    return counts_df.select(
        "doc_id",
        "counts.*",
        _fixed_rejection_reason(col("counts")).isNotNull().alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    counts_df = with_columns_evaluated_once(
        docs.select(record_struct()), counts=text_counts(text_or_empty("record.text"))
    )
    return counts_df.filter(_rejection_reason(col("counts"), rules).isNull()).select(
        "record.*"
    )


def text_counts(text: Column) -> Column:
    """Return a struct of word, character and line counts for an entire non-null text.

    `word_chars` counts code points in words, `n_lines` counts lines containing a word, `n_dup_lines` counts such lines
    that duplicate an earlier one, and `n_repeat_words` counts words in any trigram that occurs more than once.
    """

    def build_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        candidate_chars = parts["unusual"]
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            **{
                name: regexp_count(candidate_chars, lit(pattern))
                for name, pattern in _CHARACTER_CLASSES.items()
            },
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
        }
        return struct(
            *(metric.cast("bigint").alias(name) for name, metric in metrics.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        # Most characters are in no counted class, so strip them once instead of rescanning them for each class.
        array_join(regexp_extract_all(text, lit("[^a-z ]+"), 0), "").alias("unusual"),
    )
    return let(parts, build_counts)


def text_statistics(counts: Column) -> dict[str, Column]:
    """Return the features for learned rules: ratios of `text_counts` that are comparable across text lengths."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "marks_per_word": ratio("n_marks", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
    }


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting by hash to find candidates and then by text to verify them.

    A hashed entry packs 32 bits of the trigram's hash above its start index. Each candidate is then expanded to a
    string of its three words and its start index.
    """
    hashed_trigrams = transform(
        F.slice(words, 3, size(words)),
        lambda last_word, start: _hashed_trigram(words, start, last_word),
    )
    candidates = _keep_duplicate_entries(
        hashed_trigrams, lambda entry: shiftright(entry, 32)
    )
    literal_trigrams = transform(
        candidates, lambda entry: _literal_trigram(words, entry)
    )
    repeated = _keep_duplicate_entries(
        literal_trigrams, lambda entry: substring_index(entry, " ", 3)
    )
    starts = transform(
        repeated, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _hashed_trigram(words: Column, start: Column, last_word: Column) -> Column:
    return shiftleft(xxhash64(words[start], words[start + 1], last_word), 32).bitwiseOR(
        start
    )


def _literal_trigram(words: Column, hashed_entry: Column) -> Column:
    start = hashed_entry.bitwiseAND(0xFFFFFFFF).cast("int")
    return concat_ws(" ", F.slice(words, start + 1, 3), start.cast("string"))


def _keep_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries with equal keys must be adjacent once sorted."""

    def filter_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: (keys[i] == get(keys, i - 1)) | (keys[i] == get(keys, i + 1)),
        )

    return let(
        sort_array(entries),
        lambda sorted_entries: let(
            transform(sorted_entries, key_fn),
            partial(filter_duplicates, sorted_entries),
        ),
    )


def _fixed_rejection_reason(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return when(counts["n_words"] < MIN_WORDS, "too few words").when(
        too_repetitive, "too repetitive"
    )


def _rejection_reason(counts: Column, rules: DecisionList) -> Column:
    return coalesce(
        _fixed_rejection_reason(counts), rules.first_match(text_statistics(counts))
    )
