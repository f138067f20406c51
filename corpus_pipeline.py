"""Build packed training sequences from raw documents: quality filtering, exact and near dedup, mixing and packing.

Each stage takes the session, the previous stage's output and the input table directory. Every stage except the last
preserves the input columns, regardless of their names. All stages treat null text as empty, never truncate text, and
return no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from millwright.llm.corpus import read_labels
from millwright.llm.exact_dedup import drop_exact_duplicates
from millwright.llm.mixing import mix_documents
from millwright.llm.near_dedup import drop_near_duplicates
from millwright.llm.packing import pack_pieces
from millwright.llm.quality import drop_low_quality, learn_quality_rules
from millwright.llm.queries import (
    MIX,
    SEQUENCE_LENGTH,
    TOKENIZER,
    document_pieces,
    with_checksums,
)
from millwright.llm.stages import run_stages
from millwright.llm.tokens import resolve_tokenizer_path
from millwright.session import build_session
from millwright.sources.scratch import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the fixed quality rules and the rules learned from the labels.

    Null and empty texts are dropped. Duplicate rows get the same result. A null id only excludes a row from the
    training examples.
    """
    return drop_low_quality(docs, learn_quality_rules(docs, read_labels(spark, sf_dir)))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id.

    Null and empty texts are treated as equal, non-null ids take precedence, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Texts with no words never match and are kept. Non-null ids take precedence, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting a document once for each time it is sampled.

    A null source is ordered last. Texts with no words are never sampled, and duplicate rows count separately.
    """
    return mix_documents(docs, MIX)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each document piece with its token ids and sequence position.

    Empty text yields only the end token. Each duplicate row produces its own pieces under the same (possibly null) id.
    """
    return pack_pieces(document_pieces(docs), SEQUENCE_LENGTH, digest=with_checksums)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet under `output`.

    A rerun with the same `output` resumes after the last completed stage, unless the inputs, the code or the tokenizer
    have changed.
    """
    return run_stages(
        spark,
        STAGES,
        sf_dir,
        output or scratch_path(spark),
        [resolve_tokenizer_path(TOKENIZER)],
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the result of every stage: new, or that of a stopped run",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
