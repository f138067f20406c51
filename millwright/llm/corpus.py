"""Corpus table readers and conventions shared by all corpus operators.

A *document* is a row with an integer `doc_id` and a `text`. Null text is treated as empty. Ids may be null or
non-unique: rows with the same id but different text are distinct documents, and rows matching on both are *duplicates*.
Operators that pass documents through wrap each row in a struct so input columns cannot collide with internal columns.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    regexp_count,
    struct,
    to_json,
    transform,
    xxhash64,
)

from millwright.operators.frames import create_literal_df
from millwright.sources import storage
from millwright.sources.tables import table_path

logger = logging.getLogger(__name__)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `conversations` table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table. If the corpus has none yet, log a warning and return an empty DataFrame."""
    if storage.exists(spark, table_path(data_dir, "labels")):
        return read_corpus_table(spark, data_dir, "labels")
    logger.warning("%s has no labels, so nothing is learned", data_dir)
    return create_literal_df(spark, [], "doc_id bigint, quality int, toxic int")


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a non-null text."""
    return regexp_count(text, lit(WORD)).cast("bigint")


def row_key() -> Column:
    """Build a non-null document key from `doc_id` and a text hash that distinguishes documents with the same id."""
    # Cast to the exact stored type so that a join against persisted keys reuses the existing partitioning.
    return struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id: bigint, variant: bigint>"
    )


def record_struct() -> Column:
    """Pack all input columns into a struct named `record`."""
    return struct("*").alias("record")


def non_text_fields() -> Column:
    """Serialize all `record` fields except `text` to JSON so they can be hashed and sorted regardless of type."""
    return to_json(col("record").dropFields("text"), {"timeZone": "UTC"})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def filter_documents_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `row_key` is in `keys`, preserving all columns.

    Text is shuffled only once: the join reuses the partitioning from the deduplication step.
    """
    records = docs.select(row_key().alias("row_key"), record_struct())
    deduplicated = records.groupBy("row_key").agg(
        min_by("record", non_text_fields()).alias("record")
    )
    return deduplicated.join(keys.select("row_key"), "row_key", "left_semi").select(
        "record.*"
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Sample up to `max_ids` labelled ids by hash and return the `text` and boolean `label` of their documents.

    Multiple labels for an id are resolved by majority vote. Ties, null labels and null ids are excluded.
    """
    votes = labels.groupBy("doc_id").agg(avg(col(label_col).cast("int")).alias("share"))
    eligible = votes.filter(col("share") != 0.5).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled = eligible.orderBy(xxhash64("doc_id"), "doc_id").limit(max_ids)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(broadcast(sampled), "doc_id").select(
        "text", (col("share") > 0.5).alias("label")
    )
