"""Queries that run the corpus operators on a directory of input tables with the project's standard settings.

When an operator's output is large, such as token ids, shards or archives, the query returns digests of it instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from millwright.llm.capture_index import index_captures
from millwright.llm.chat import conversation_digests, build_prefix_target_examples
from millwright.llm.corpus import read_corpus_table, read_labels, text_or_empty
from millwright.llm.divergence import source_divergence
from millwright.llm.exact_dedup import find_duplicate_groups
from millwright.llm.lexicon_learning import learn_lexicon
from millwright.llm.mixing import Mix, allocate_words, cycling_weights
from millwright.llm.near_dedup import find_near_duplicate_clusters
from millwright.llm.packing import pack_pieces
from millwright.llm.personal_data import SEED_KINDS, find_personal_data
from millwright.llm.quality import evaluate_quality, learn_quality_rules
from millwright.llm.sharding import record_size, write_shards
from millwright.llm.token_counts import count_tokens
from millwright.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from millwright.llm.toxicity import score_toxicity
from millwright.llm.warc import write_archives
from millwright.operators.frames import repartition_if_small
from millwright.sources.scratch import scratch_path, write_table

TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 2
SHARDS = 40
MIX = Mix(cycling_weights([1, 2, 3]), scale=1.0, max_epochs=3)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed span counts by kind, seed digest, and all spans as comma-joined `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document and the group size for each document's exact-duplicate group."""
    return find_duplicate_groups(_read_documents(spark, data_dir))


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in a training sequence and a checksum of its token ids."""
    pieces = document_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces,
        SEQUENCE_LENGTH,
        digest=lambda parts: with_checksums(parts).drop("token_ids"),
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in the new directory `output` and return the capture index built from them."""
    root = output or scratch_path(spark)
    index = index_captures(
        root, write_archives(read_corpus_table(spark, data_dir, "pages"), root)
    )
    return index.select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "index_part", "index_line"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the labels of the `held_out` 20% of ids."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = _read_documents(spark, data_dir)
    lexicon = learn_lexicon(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    scores = score_toxicity(repartition_if_small(docs, "doc_id"), lexicon)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to shards balanced by row count in the new directory `output` and list the stored rows."""
    return write_shards(
        _read_documents(spark, data_dir), output or scratch_path(spark), SHARDS
    ).select(
        "doc_id",
        record_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed and learned quality rules."""
    docs = _read_documents(spark, data_dir)
    rules = learn_quality_rules(docs, read_labels(spark, data_dir))
    return evaluate_quality(repartition_if_small(docs, "doc_id"), rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    return allocate_words(_read_documents(spark, data_dir), MIX)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches directly."""
    return find_near_duplicate_clusters(_read_documents(spark, data_dir))


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
        lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reached r GROUP BY doc_id
"""


def chat_examples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all chat training examples to the new directory `output` and return digests of the stored rows."""
    examples = build_prefix_target_examples(
        read_corpus_table(spark, data_dir, "conversations"), keep_unanswered=True
    )
    return conversation_digests(
        write_table(examples, output or scratch_path(spark)).rows
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its ten most distinctive terms, per language."""
    return source_divergence(_read_documents(spark, data_dir))


SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*)::HUGEINT + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), groups AS (SELECT DISTINCT lang, source FROM docs), shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
        1 + 1000000000 * (count(doc)::HUGEINT + 2) // sum(count(doc) + 2) OVER (PARTITION BY lang, source) AS p
    FROM groups JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY lang, source, term, q
), priced AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS f
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source
    UNION ALL SELECT lang, a.source, 'pair', b.source, 0
    FROM groups a JOIN groups b USING (lang) WHERE a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, sum(f)::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY sum(f) DESC, item))::INT AS rank
FROM priced GROUP BY lang, source, part, item QUALIFY part = 'pair' OR rank <= 10
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the model's context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `tokenize_into_pieces` on the documents with this module's settings."""
    return tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, a checksum of each piece's token ids."""
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
