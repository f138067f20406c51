"""Synthetic test documents. Each row is a tuple of doc_id, text and an optional source."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

_INTERNAL_COLUMNS = "record row_key key size count counts kept value name bucket spans words score row_no _salt".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "bdfgkmnprtvz" for vowel in "aeou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows and IDs, and unusual Unicode."""
    return [
        (-5, None, "web"),
        (-4, "", None),
        (-3, " \t\r\n\v\f", "web"),
        (None, None, None),
        (None, generate_text("no id", 60), "web"),
        (None, generate_text("no id either", 60), "books"),
        *[(9001, generate_text("repeated", 70), "books")] * 7,
        (9002, generate_text("one id", 55), "web"),
        (9002, generate_text("same id", 55), "web"),
        (9003, generate_text("long", 30_000), None),
        (9004, "x" * 70_000, "web"),
        (9005, "İß 𝒳😀\u00a0no-break \u2028 \x00 e\u0301 é " * 12, "𝒳"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal columns, plus some with edge-case names and types."""
    clashing_df = df.withColumns(
        {name: lit(f"my {name}") for name in _INTERNAL_COLUMNS}
    )
    return clashing_df.withColumns(
        {"a.b c": lit(1), "tags": create_map(lit("k"), lit("v"))}
    )


def collect_without_clashing_columns(df: DataFrame) -> list[tuple]:
    """Assert that the columns added by `with_clashing_columns` are preserved, and return the rows without them."""
    assert df.columns[:3] == DOCUMENT_SCHEMA.names and set(_INTERNAL_COLUMNS) | {
        "a.b c",
        "tags",
    } <= set(df.columns)
    rows = df.collect()
    assert all(row[name] == f"my {name}" for row in rows for name in _INTERNAL_COLUMNS)
    return [tuple(row)[:3] for row in rows]


def uses_python_workers(plan: str) -> bool:
    """Return whether a physical plan sends rows to Python workers."""
    return bool(re.search("Python|Pandas|Arrow", plan))
