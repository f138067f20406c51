"""Cluster orders by description text as a starting point for manual review."""

from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
)

from millwright.operators.frames import union_by_name
from millwright.operators.kmeans import training_points
from millwright.sources.scratch import materialize, write_scratch

MAX_CENTROID_BYTES = 64 << 20

# A fit has converged when no centroid moves further than this; all vectors have unit length.
_TOLERANCE = 1e-2
# Allocating this many hash buckets per distinct term keeps collisions rare.
_BUCKETS_PER_TERM = 8
_BYTES_PER_BUCKET = 8
_TERMS_PER_CLUSTER = 5


def cluster_texts(
    orders: DataFrame,
    clusters: int = 32,
    seed: int = 42,
    num_inits: int = 2,
    centre_bytes: int = MAX_CENTROID_BYTES,
) -> DataFrame:
    """Cluster orders with k-means on the TF-IDF vectors of their full defect and service descriptions.

    Each order gets a `cluster_id`, the cluster's size and its most distinctive terms. Orders with no terms
    are retained, with nulls in all three columns.

    Centroids are dense and broadcast on every iteration, so their total size is capped at `centre_bytes`. The cap
    never drops terms: a vocabulary that exceeds it causes more hash collisions instead.
    """
    passthrough_cols = ("order_id", "sector", "asset_label", "total_value")
    has_terms = size("terms") > 0
    documents = write_scratch(
        _with_terms(orders).select(*passthrough_cols, "terms"),
        worded=count_if(has_terms),
    )
    assignments = documents.rows.filter(~has_terms).withColumn(
        "cluster_id", lit(None).cast("int")
    )
    if documents.figures["worded"]:
        max_buckets = max(centre_bytes // (clusters * _BYTES_PER_BUCKET), 1)
        vectors = write_scratch(_tf_idf(documents.rows.filter(has_terms), max_buckets))
        with training_points(vectors, "order_id", clusters) as points:
            best_model = points.fit(
                clusters, range(seed, seed + num_inits), _TOLERANCE
            )[0]
        assignments = materialize(
            union_by_name(
                best_model.assign(vectors.rows, "cluster_id").drop("features"),
                assignments,
            )
        )
    enriched = assignments.join(
        broadcast(_describe_clusters(assignments)), "cluster_id", "left"
    )
    return enriched.select(
        *passthrough_cols, "cluster_id", "cluster_size", "cluster_terms"
    )


def _with_terms(orders: DataFrame) -> DataFrame:
    """Tokenize both descriptions into `terms` (words and numbers), removing Portuguese stop words.

    Tokens are deduplicated per description, so a part named in both the defect and the service counts twice
    and outweighs the boilerplate at the end of a report.
    """
    token_pattern = lit(r"[\p{L}\p{M}\p{N}]+")
    tokens = [
        array_distinct(regexp_extract_all(lower(text), token_pattern, 0))
        for text in ("defect_text", "service_text")
    ]
    stop_words = StopWordsRemover.loadDefaultStopWords("portuguese")
    remover = StopWordsRemover(
        inputCol="words", outputCol="terms", stopWords=stop_words, caseSensitive=True
    )
    return remover.transform(
        orders.withColumn("words", flatten(array_compact(array(*tokens))))
    )


def _tf_idf(documents: DataFrame, max_buckets: int) -> DataFrame:
    """Add L2-normalized TF-IDF `features`. Terms unique to one order cannot indicate similarity and get zero weight."""
    vocab_size = (
        documents.select(explode("terms").alias("term"))
        .agg(approx_count_distinct("term"))
        .first()[0]
    )
    num_buckets = min(1 << (_BUCKETS_PER_TERM * vocab_size).bit_length(), max_buckets)
    term_counts = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=num_buckets
    ).transform(documents)
    weighted = (
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2)
        .fit(term_counts)
        .transform(term_counts)
    )
    return (
        Normalizer(inputCol="weights", outputCol="features")
        .transform(weighted)
        .drop("counts", "weights")
    )


def _describe_clusters(assignments: DataFrame) -> DataFrame:
    """Return one row per cluster, with its size and the terms that are frequent in it but rare elsewhere."""
    terms = assignments.select(
        "cluster_id", explode(array_distinct("terms")).alias("term")
    )
    term_counts = terms.groupBy("cluster_id", "term").count()
    weight = (
        col("count") / F.sum("count").over(Window.partitionBy("term")) * col("count")
    )
    rank = row_number().over(
        Window.partitionBy("cluster_id").orderBy(desc("weight"), "term")
    )
    # Spark applies the rank limit within each task before shuffling the terms by cluster.
    top_terms = (
        term_counts.withColumn("weight", weight)
        .withColumn("rank", rank)
        .filter(col("rank") <= _TERMS_PER_CLUSTER)
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term"))).term
    cluster_terms = top_terms.groupBy("cluster_id").agg(
        array_join(sorted_terms, ", ").alias("cluster_terms")
    )
    return cluster_terms.join(
        assignments.groupBy("cluster_id").agg(count("*").alias("cluster_size")),
        "cluster_id",
    )
