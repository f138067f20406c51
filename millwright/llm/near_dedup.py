"""Near-duplicate detection using an exact Jaccard similarity join on word shingles that exploits set relations.

1. Reduce each set to its shared, weighted tokens (`shingles`). Sets that share too little cannot match anything.
2. Collapse sets with the same size and shared tokens into one node (`twin_id`), since they have the same matches. This
   covers exact duplicates and any number of documents that fill the same template with unique words.
3. Bucket sets into *groups* by weighted MinHash, and split each group into chunks of bounded size. Grouping only
   partitions the work; matches are found across groups as well as within them.
4. For each skewed group, compute a *centre*: the tokens present in most of its sets. Sets close enough to the centre
   are guaranteed to match each other, so they form a *core* that needs no internal pairwise comparisons.
5. Build an inverted index whose posting lists have one block per group, storing its minimum size and best position.
   Two groups are a candidate pair only if some pair of their blocks passes the size and position filters.
6. Put sets with short prefixes in a *posting list* per prefix token instead, because pairing them by group would give
   one row per pair for boilerplate text. Posting lists are chunked too; a pair belongs to its first common token.
7. Join each candidate chunk pair in a task (`set_join`), which skips by position within blocks and reuses results
   across similar sets. It returns counts and a spanning forest, so document pairs are never materialized as rows.

Shingles are compared by 64-bit hashes.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from millwright.llm.components import connected_components
from millwright.llm.corpus import filter_documents_by_keys
from millwright.llm.set_join import LINK_RESULT_SCHEMA, Threshold, join_chunks
from millwright.llm.shingles import build_shared_shingle_sets
from millwright.operators.frames import union_by_name
from millwright.operators.joins import hot_key_hashes, join_lookup
from millwright.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
CHUNK_SETS = 1000

_CHUNK_TOKENS = 200_000
_MIN_HASHES = 2
# A group uses posting lists unless it is a core or contains a set whose prefix has more than this many tokens.
_SHORT_PREFIX = 32


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Each document is represented by its distinct shingles of `shingle_words` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two rows are linked if their Jaccard similarity is at least `similarity`, which
    includes duplicate rows. `component_id` is the smallest id in the row's connected component, and is null only if
    all ids in it are null. Null texts and texts without words have no shingles or links. Empty input returns no rows.
    """
    return _classes(docs, shingle_words, Threshold.of(similarity), chunk_sets).select(
        "row_key.doc_id",
        col("size").alias("n_shingles"),
        col("first_key.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep one row with the smallest id per cluster (see `find_near_duplicate_clusters`), preserving all columns."""
    clusters = _classes(docs, shingle_words, Threshold.of(similarity), CHUNK_SETS)
    return filter_documents_by_keys(
        docs, clusters.filter(col("row_key") == col("first_key"))
    )


def _classes(
    docs: DataFrame, shingle_words: int, threshold: Threshold, chunk_sets: int
) -> DataFrame:
    """Return each row's `row_key`, `size` and `n_links`, and the `first_key` of its connected component."""
    rows = _group_identical_sets(
        build_shared_shingle_sets(docs, shingle_words), threshold
    )
    linkable = rows.filter(col("twin_id").isNotNull())
    nodes = materialize(
        linkable.groupBy("twin_id")
        .agg(
            count("*").alias("copies"),
            F.min(
                struct(col("row_key.doc_id").isNull().alias("lacks_id"), "row_key")
            ).alias("first"),
            *(
                first(name).alias(name)
                for name in ("size", "shared", "tokens", "weights")
            ),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    hot_hashes = hot_key_hashes(nodes, ["twin_id"], counted_in="copies")
    linked = _resolve_components(
        nodes, _compute_link_results(nodes, threshold, chunk_sets), threshold
    )
    clustered = join_lookup(
        linkable, linked, ["twin_id"], "left", hot_hashes=hot_hashes
    )
    return union_by_name(clustered, rows.filter(col("twin_id").isNull())).select(
        "row_key",
        "size",
        coalesce("first_key", "row_key").alias("first_key"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _group_identical_sets(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Add a `twin_id` fingerprint to rows with enough shared weight to match, and null out the tokens of the rest."""
    shared_weight = aggregate(
        "weights", lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )
    can_meet_threshold = threshold.scale * col("shared") >= threshold.share * (
        col("size") + col("shared")
    )
    is_linkable = (col("size") > 0) & can_meet_threshold
    fingerprint = unhex(md5(to_json(struct("size", "tokens"))))
    linkable_cols = {
        "twin_id": fingerprint,
        "tokens": col("tokens"),
        "weights": col("weights"),
    }
    return materialize(
        sets.withColumn("shared", shared_weight).withColumns(
            {name: when(is_linkable, value) for name, value in linkable_cols.items()}
        )
    )


def _compute_link_results(
    nodes: DataFrame, threshold: Threshold, chunk_sets: int
) -> DataFrame:
    """Return `node`, `links` and `root` rows: partial link counts to sum per node, and edges spanning each component."""
    grouped = materialize(
        nodes.drop("twin_id", "first").join(_compute_prefixes(nodes, threshold), "node")
    )
    groups = _group_sizes(grouped, chunk_sets)
    core_results = []
    if hot_hashes := hot_key_hashes(groups, ["group"], counted_in="sets"):
        cores = _assign_cores(
            grouped, groups.filter(xxhash64("group").isin(hot_hashes)), threshold
        )
        core_totals = cores.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("node").alias("root")
        )
        core_members = join_lookup(
            cores, materialize(core_totals), ["core"], row_id="node"
        )
        core_results.append(
            core_members.select(
                "node", (col("total") - col("copies")).alias("links"), "root"
            )
        )
        with_cores = grouped.join(cores.drop("copies"), "node", "left")
        grouped = materialize(
            with_cores.withColumns(
                {"group": coalesce("core", "group"), "is_core": isnotnull("core")}
            )
        )
        groups = _group_sizes(grouped, chunk_sets)
        hot_hashes = hot_key_hashes(groups, ["group"], counted_in="sets")
    chunk_pairs = _candidate_chunk_pairs(grouped, groups, hot_hashes, chunk_sets)
    return materialize(
        union_by_name(
            chunk_pairs.mapInArrow(partial(join_chunks, threshold), LINK_RESULT_SCHEMA),
            *core_results,
        )
    )


def _compute_prefixes(nodes: DataFrame, threshold: Threshold) -> DataFrame:
    """Compute each node's `group` and `prefix`: the tokens that could be its first common token with a matching set.

    A token's `reach` is the largest matching set size for which that holds. The group is hashed from the tokens after
    the prefix, which are the most frequent and therefore stable across variants of the same text.
    """
    suffix_window = (
        Window.partitionBy("node")
        .orderBy(desc("pos"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    entries = (
        nodes.repartition("node")
        .select("node", "size", posexplode(arrays_zip("tokens", "weights")))
        .select(
            "node",
            "size",
            "pos",
            col("col.tokens").alias("token"),
            col("col.weights").alias("weight"),
        )
        .withColumn("rest", F.sum("weight").over(suffix_window))
    )

    def meets_threshold(overlap: Column) -> Column:
        return threshold.scale * overlap >= threshold.share * (col("size") + overlap)

    def min_hash(seed: int) -> Column:
        uniform = (shiftrightunsigned(xxhash64("token", lit(seed)), 11) + 1) / 2.0**53
        return min_by(
            "token",
            when(
                ~meets_threshold(col("rest") - col("weight")),
                -log(uniform) / col("weight"),
            ),
        )

    max_match_size = call_function(
        "div", threshold.scale * col("rest"), lit(threshold.share)
    ) - col("size")
    prefixes = entries.groupBy("node").agg(
        array(*map(min_hash, range(_MIN_HASHES))).alias("min_hashes"),
        collect_list(
            when(
                meets_threshold(col("rest")),
                struct("token", max_match_size.alias("reach")),
            )
        ).alias("prefix"),
    )
    return prefixes.withColumns(
        {"group": xxhash64("min_hashes"), "is_core": lit(False)}
    )


def _group_sizes(grouped: DataFrame, chunk_sets: int) -> DataFrame:
    """Count the `sets` and `chunks` in each group, and flag the groups that use posting lists (`is_listed`)."""
    uses_posting_lists = (F.max(F.size("prefix")) <= _SHORT_PREFIX) & ~col("is_core")
    return materialize(
        grouped.groupBy("group", "is_core").agg(
            *_load_aggregates(chunk_sets), uses_posting_lists.alias("is_listed")
        )
    )


def _load_aggregates(chunk_sets: int) -> list[Column]:
    load = greatest(count("*") / chunk_sets, F.sum(F.size("tokens")) / _CHUNK_TOKENS)
    return [count("*").alias("sets"), ceil(load).alias("chunks")]


def _assign_cores(
    grouped: DataFrame, crowded: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the `core` of each `node` that has one. `crowded` holds the skewed groups, at most one per hot key.

    Two sets containing a and b of a centre's weight w overlap by at least a + b - w. So all sets for which 2a - w is
    enough to match a set of their own size also match each other. Each set is tested against the largest skewed group
    that shares a MinHash value with it.
    """
    exploded_tokens = inline(
        arrays_zip(col("tokens").alias("token"), col("weights").alias("weight"))
    )
    centres = materialize(
        grouped.join(broadcast(crowded.select("group", "sets")), "group")
        .select(col("group").alias("centre"), "sets", "min_hashes", exploded_tokens)
        .groupBy("centre", "sets", "min_hashes", "token", "weight")
        .count()
        .filter(2 * col("count") > col("sets"))
    )
    centre_by_min_hash = (
        centres.groupBy("sets", "centre", "min_hashes")
        .agg(F.sum("weight").alias("centre_weight"))
        .select(
            explode("min_hashes").alias("min_hash"),
            struct("sets", "centre", "centre_weight").alias("offer"),
        )
        .groupBy("min_hash")
        .agg(F.max("offer"))
    )
    candidate_cols = [f"offer_{i}" for i in range(_MIN_HASHES)]
    for i, name in enumerate(candidate_cols):
        keyed = grouped.withColumn("min_hash", col("min_hashes")[i])
        grouped = keyed.join(
            broadcast(centre_by_min_hash.toDF("min_hash", name)), "min_hash", "left"
        )
    candidates = grouped.withColumn("offer", greatest(*candidate_cols)).filter(
        isnotnull("offer")
    )

    join_keys = ["centre", "token"]
    overlap = col("common")
    tokens = candidates.select("node", "size", "copies", "offer.*", exploded_tokens)
    return materialize(
        join_lookup(
            tokens, centres.select(*join_keys), join_keys, "left_semi", row_id="node"
        )
        .groupBy("node", "size", "copies", "centre", "centre_weight")
        .agg(F.sum("weight").alias("common"))
        .filter(
            threshold.scale * (2 * overlap - col("centre_weight"))
            >= threshold.share * 2 * col("size")
        )
        .select("node", "copies", xxhash64("centre").alias("core"))
    )


def _in_index_prefix() -> Column:
    """Check for the first half of the prefix, where `reach` >= `size`, as required for the smaller set of a match."""
    return col("reach") >= col("size")


def _passes_size_filter(other: str) -> Column:
    return (col("size") <= col(f"{other}.reach")) & (
        col(f"{other}.size") <= col("reach")
    )


def _candidate_group_pairs(flagged_sets: DataFrame) -> DataFrame:
    """Return pairs of distinct groups (`one`, `other`) that may contain a match, unless both use posting lists."""
    blocks = materialize(
        flagged_sets.select("group", "is_listed", "size", inline("prefix"))
        .groupBy("token", "group", "is_listed")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    group_cols = (col("group"), col("partner.group"))
    block_pairs = []
    for probe_blocks, partner_filter in (
        (blocks, _in_index_prefix()),
        (blocks.filter(_in_index_prefix()), ~_in_index_prefix()),
    ):
        partner_blocks = blocks.filter(partner_filter & ~col("is_listed"))
        lookup = partner_blocks.select(
            "token", struct("group", "size", "reach").alias("partner")
        )
        block_pairs.append(join_lookup(probe_blocks, lookup, ["token"], row_id="group"))
    pairs = union_by_name(*block_pairs).filter(
        (group_cols[0] != group_cols[1]) & _passes_size_filter("partner")
    )
    return pairs.select(
        least(*group_cols).alias("one"), greatest(*group_cols).alias("other")
    ).distinct()


def _build_posting_lists(sets: DataFrame) -> DataFrame:
    """Return one row per set and prefix token (`owner`) that could be its first common token with another set.

    Each token has one `group` for postings inside the index prefix and another for the rest.
    """
    entries = sets.select(
        "node", "size", "copies", "tokens", "weights", inline("prefix")
    )
    size, max_match_size = (
        when(_in_index_prefix(), col(name)) for name in ("size", "reach")
    )
    size_bounds = struct(
        F.min(size).alias("size"), F.max(max_match_size).alias("reach")
    )
    token_stats = entries.groupBy("token").agg(
        size_bounds.alias("early"), count("*").alias("sets")
    )
    candidate_tokens = materialize(
        token_stats.filter((col("sets") > 1) & isnotnull("early.size")).drop("sets")
    )
    postings = join_lookup(entries, candidate_tokens, ["token"], row_id="node").filter(
        _passes_size_filter("early")
    )
    key_cols = {"group": xxhash64("token", _in_index_prefix()), "owner": col("token")}
    return materialize(postings.withColumns(key_cols).drop("token", "reach", "early"))


def _candidate_chunk_pairs(
    grouped: DataFrame, groups: DataFrame, crowded: list[int], chunk_sets: int
) -> DataFrame:
    """Return each candidate chunk pair once, as `indexed` and `probes`; `probes` is null for a chunk's self-join."""
    pairwise_groups = materialize(groups.filter(~col("is_listed")))
    group_counts = pairwise_groups.select("group", "sets")
    flagged_sets = join_lookup(
        grouped, group_counts, ["group"], "left", row_id="node", hot_hashes=crowded
    )
    flagged_sets = flagged_sets.withColumn("is_listed", isnull("sets"))
    postings = _build_posting_lists(flagged_sets.filter("is_listed"))
    posting_lists = materialize(
        postings.groupBy("group", "owner").agg(*_load_aggregates(chunk_sets))
    )

    member = struct("node", "size", "copies", "tokens", "weights", "owner")
    large_groups = materialize(
        union_by_name(groups, posting_lists)
        .filter(col("chunks") > 1)
        .select("group", "chunks", "sets")
    )
    crowded = hot_key_hashes(large_groups, ["group"], counted_in="sets")
    large_groups = large_groups.drop("sets")
    chunk_count = coalesce("chunks", lit(1))
    chunks = materialize(
        join_lookup(
            union_by_name(grouped, postings),
            large_groups,
            ["group"],
            "left",
            row_id="node",
            hot_hashes=crowded,
        )
        .groupBy(
            struct("group", pmod(xxhash64("node"), chunk_count).alias("number")).alias(
                "chunk"
            )
        )
        .agg(sort_array(collect_list(member)).alias("members"))
    )

    self_pairs = pairwise_groups.filter((col("sets") > 1) & ~col("is_core")).select(
        "group", "group"
    )
    group = col("group")
    index_group = xxhash64("owner", lit(True))
    posting_pairs = posting_lists.filter(
        (group != index_group) | (col("sets") > 1)
    ).select(least(group, index_group), greatest(group, index_group))
    pairs = _candidate_group_pairs(flagged_sets).union(self_pairs).union(posting_pairs)
    for side, other_side in (("one", "other"), ("other", "one")):
        pairs = (
            join_lookup(
                pairs,
                large_groups.withColumnRenamed("group", side),
                [side],
                "left",
                row_id=other_side,
            )
            .withColumn("number", explode(sequence(lit(0), chunk_count - 1)))
            .select(struct(col(side).alias("group"), "number").alias(side), other_side)
        )
    pairs = materialize(pairs.filter(col("one") <= col("other")))

    hot_chunk_hashes = hot_key_hashes(
        pairs.select(explode(array("one", "other")).alias("chunk")), ["chunk"]
    )
    for side, other_side, role in (
        ("one", "other", "probes"),
        ("other", "one", "indexed"),
    ):
        pairs = join_lookup(
            pairs,
            chunks.toDF(side, role),
            [side],
            row_id=other_side,
            hot_hashes=hot_chunk_hashes,
        )
    return pairs.select(
        "indexed", when(col("one") != col("other"), col("probes")).alias("probes")
    )


def _resolve_components(
    nodes: DataFrame, link_results: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the per-row `n_links` and the component's `first_key` for each `twin_id` that has links."""
    link_counts = link_results.groupBy("node").agg(F.sum("links").alias("links"))
    copies_match = threshold.scale * col("shared") >= threshold.share * 2 * col("size")
    n_links = coalesce("links", lit(0)) + when(
        copies_match, col("copies") - 1
    ).otherwise(0)
    linked = materialize(
        nodes.join(link_counts, "node", "left")
        .join(
            connected_components(link_results.select("node", "root").distinct()),
            "node",
            "left",
        )
        .select(
            "twin_id",
            "first",
            n_links.alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
        .filter(col("n_links") > 0)
    )
    representatives = linked.groupBy("component").agg(
        F.min("first")["row_key"].alias("first_key")
    )
    joined = join_lookup(linked, representatives, ["component"], row_id="twin_id")
    return joined.select("twin_id", "n_links", "first_key")
