"""Score text toxicity using a weighted lexicon.

Each text is normalized (folded) so that obfuscated spellings match their plain forms, then one Aho-Corasick automaton
finds all terms and exception phrases in a single pass. The weights of terms not covered by an exception are summed and
divided by a power of the word count. Scoring takes one scan and no shuffle. See `lexicon_learning` to build lexicons.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millwright.llm.corpus import text_or_empty

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits and symbols.
_HOMOGLYPHS = {
    "a": "аАαΑ4@",
    "b": "вВΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "9",
    "h": "һнНΗ",
    "i": "іІιΙı1!",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5$",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Treat `@`, `$` and `!` as punctuation when no letter or digit follows. A `!` that starts a word is also punctuation.
_PUNCTUATION = re.compile(r"[@$!](?:(?<![@$!].)[@$!]*+(?![^\W_])|(?<=!)(?<![\w@$].))")
_SCORE_SCHEMA = "doc_id bigint, score double, terms array<string>"


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and the exception phrases within which a term is ignored.

    A term or phrase matches one or more whole words; a trailing `*` makes the last word a prefix match. Accents in an
    entry must appear in the text, which may have additional ones. A text's *density* is the sum of its matched term
    weights divided by `word_count ** length_exponent`, and a density of `midpoint` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    length_exponent: float = 0.5
    midpoint: float = 0.03

    def score(self, total_weight: float, word_count: int) -> float:
        """Return a score from 0 to 1, given a text's total term weight and word count."""
        density = total_weight / max(word_count, 1) ** self.length_exponent
        return density / (density + self.midpoint)


class Matcher:
    """Normalizes texts and matches terms in them."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._letters = _CharacterTable(_normalize_character)
        self._skeletons = _CharacterTable(_skeleton)
        self._automaton = ahocorasick.Automaton()
        for entry, is_exception in sorted(
            [*zip(terms, repeat(False)), *zip(exceptions, repeat(True))]
        ):
            pattern = (
                self.fold(entry).rstrip() if entry.endswith("*") else self.fold(entry)
            )
            accents = [
                (offset, letter)
                for offset, letter in enumerate(pattern)
                if not letter.isascii()
            ]
            if (key := pattern.translate(self._skeletons)).strip():
                self._automaton.add_word(
                    key,
                    [
                        *self._automaton.get(key, []),
                        (len(key), accents, entry, is_exception),
                    ],
                )
        self._automaton.make_automaton()

    def fold(self, text: str) -> str:
        """Normalize a text to lowercase words with homoglyphs replaced, each surrounded by single spaces."""
        composed = unicodedata.normalize("NFKC", _PUNCTUATION.sub(" ", text))
        return " ".join(["", *composed.translate(self._letters).split(), ""])

    def hits(self, folded: str) -> list[tuple[int, str]]:
        """Return (offset of the preceding space, term) for each match not contained in an exception phrase."""
        term_spans, exception_spans = [], []
        for end, entries in (
            self._automaton.iter(folded.translate(self._skeletons))
            if len(self._automaton)
            else ()
        ):
            for length, accents, entry, is_exception in entries:
                start = end + 1 - length
                if all(folded[start + offset] == letter for offset, letter in accents):
                    (exception_spans if is_exception else term_spans).append(
                        (start, end, entry)
                    )
        exception_spans.sort()
        exception_starts = [start for start, _, _ in exception_spans]
        covered_until = [-1, *accumulate((end for _, end, _ in exception_spans), max)]
        return [
            (start, term)
            for start, end, term in term_spans
            if covered_until[bisect_right(exception_starts, start)] < end
        ]


class _CharacterTable(dict):
    """A lazy `str.translate` table that caches the result of `convert` for each character."""

    def __init__(self, convert: Callable[[str], str]):
        self._convert = convert

    def __missing__(self, code_point: int) -> str:
        return self.setdefault(code_point, self._convert(chr(code_point)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per input row: `doc_id`, the `score` of the full text, and the distinct contributing `terms`.

    Only the text column affects the score. Null and empty texts score 0, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(partial(_score_batches, lexicon), _SCORE_SCHEMA)


def count_words(folded: str) -> int:
    """Count the words in a text normalized by `Matcher.fold`."""
    return folded.count(" ") - 1


def _normalize_character(character: str) -> str:
    """Return the normalized form of a character.

    Homoglyphs map to Latin letters, invisible characters and nonspacing marks are dropped, other letters, marks and
    numbers are lowercased, and anything else becomes a space.
    """
    category = unicodedata.category(character)
    if latin_letter := next(
        (
            letter
            for letter, homoglyphs in _HOMOGLYPHS.items()
            if character in homoglyphs
        ),
        None,
    ):
        return latin_letter
    if category in ("Mn", "Cf"):
        return ""
    return character.lower()[0] if category[0] in "LMN" else " "


def _skeleton(letter: str) -> str:
    """Strip a Latin letter's accents for matching, and map `l` to `i` because the digit 1 can stand for either."""
    base_letter = unicodedata.normalize("NFD", letter)[0]
    return base_letter.replace("l", "i") if base_letter.isascii() else letter


def _score_batches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = Matcher(lexicon.weights, lexicon.exceptions)
    for batch in batches:
        scores, matched_terms = [], []
        for text in batch["text"]:
            folded = matcher.fold(text.as_py())
            terms = [term for _, term in matcher.hits(folded)]
            scores.append(
                lexicon.score(
                    sum(lexicon.weights[term] for term in terms), count_words(folded)
                )
            )
            matched_terms.append(sorted(set(terms)))
        yield pa.record_batch(
            [
                batch["doc_id"],
                pa.array(scores, pa.float64()),
                pa.array(matched_terms, pa.list_(pa.string())),
            ],
            ["doc_id", "score", "terms"],
        )
