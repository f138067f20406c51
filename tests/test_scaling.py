"""Tests for the skew handling and partitioning utilities, and the physical plans that use them."""

import re
from itertools import accumulate
from pathlib import Path
from random import Random
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    getbit,
    lit,
    nullifzero,
    spark_partition_id,
    when,
)

from millwright.errors import Refused
from millwright.functions.digests import fingerprint
from millwright.model import SILVER_LAYER
from millwright.operators import quantiles
from millwright.operators.joins import join_lookup, null_safe_join
from millwright.operators.ranking import with_rank
from millwright.operators.spelling import find_similar_labels
from millwright.operators.star import build_order_view
from millwright.queries import catalog
from millwright.session import run_in_parallel
from millwright.sources.scratch import materialize, scratch_scope, get_shared_folder
from millwright.sources.warehouse import read_star
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.tables import file_row, order


@pytest.fixture
def shuffling_spark(large_scale_spark):
    large_scale_spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield large_scale_spark
    large_scale_spark.conf.set("spark.sql.shuffle.partitions", "3")


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("hot_key", "how"),
    [(7, "inner"), (None, "left"), (7, "left_semi"), (8500, "left_anti")],
)
def test_salted_join_distributes_duplicate_hot_key_rows(shuffling_spark, hot_key, how):
    join_key = (
        when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id")).cast("bigint")
    )
    skewed_df = shuffling_spark.range(0, 9000, numPartitions=48).select(
        join_key.alias("key")
    )
    lookup_df = shuffling_spark.range(0, 8000).filter("id % 2 = 1 OR id = 0")
    lookup_df = lookup_df.select(
        nullifzero("id").cast("int").alias("key"), col("id").alias("found")
    )
    salted_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    unsalted_df = null_safe_join(skewed_df, lookup_df, ["key"], how)
    assert_rows(salted_df, unsalted_df)
    assert (
        largest_partition_share(salted_df)
        < 0.12
        < 0.33
        < largest_partition_share(unsalted_df)
    )
    assert "Broadcast" not in get_physical_plan(salted_df)


def test_hot_key_in_single_partition_is_salted_by_row_id(shuffling_spark):
    join_key = when(col("id") % 3 == 0, 7).otherwise(col("id"))
    skewed_df = shuffling_spark.range(0, 9000, numPartitions=1).withColumn(
        "key", join_key
    )
    joined_df = join_lookup(
        skewed_df, shuffling_spark.range(9000).toDF("key"), ["key"], row_id="id"
    )
    assert_rows(joined_df, skewed_df)
    assert largest_partition_share(joined_df) < 0.12


def test_salted_join_preserves_column_pruning(large_scale_spark, awkward_dir):
    projected_df = build_order_view(read_star(large_scale_spark, awkward_dir)).select(
        "total_value"
    )
    assert "_salt" in get_physical_plan(
        projected_df
    ) and "service_text" not in get_physical_plan(projected_df)


def test_salted_join_preserves_predicate_pushdown(large_scale_spark, awkward_dir):
    filtered_df = build_order_view(read_star(large_scale_spark, awkward_dir)).filter(
        "order_id = 'wanted'"
    )
    assert "_salt" in get_physical_plan(
        filtered_df
    ) and "EqualTo(order_id,wanted)" in get_physical_plan(filtered_df)


def test_label_variant_pairs_are_distributed_across_partitions(shuffling_spark):
    letters = [
        when(getbit("id", lit(bit)) == 1, "A").otherwise("a") for bit in range(11)
    ]
    pairs_df = find_similar_labels(
        shuffling_spark.range(1500).select(concat(*letters).alias("asset_label"))
    )
    assert (
        pairs_df.count() == 1500 * 1499 // 2 and largest_partition_share(pairs_df) < 0.2
    )


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        join_lookup(spark.range(10**9), spark.range(9), ["id"])
    )


def test_ranks_and_running_sums_continue_across_partitions(shuffling_spark):
    df = shuffling_spark.range(3000).select(
        "id",
        when(col("id") % 50 == 0, "rare").otherwise("common").alias("side"),
        when(col("id") % 3 == 0, 5).otherwise(F.hash("id") % 40).alias("value"),
    )
    ranked_df = with_rank(
        df, "rank", [desc("value"), "id"], section="side", running_sums={"sum": "value"}
    )
    expected = []
    for side in ("rare", "common"):
        sorted_rows = sorted(
            (row for row in df.collect() if row.side == side),
            key=lambda row: (-row.value, row.id),
        )
        sums = accumulate(row.value for row in sorted_rows)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(sorted_rows, sums, strict=True), 1)
        ]
    assert_rows(ranked_df, expected)
    assert largest_partition_share(with_rank(df, "rank", [desc("value"), "id"])) < 0.6


def test_order_statistics_match_full_sort(tables):
    rng = Random(3)
    groups = {
        "single": [5],
        "pair": [100, 101],
        "tied": [7] * 50 + [-3, 900],
        "one_band": [10**9 + rng.randrange(300) for _ in range(101)],
        "wide": [rng.randrange(-(10**6), 10**12) for _ in range(200)],
    }
    rows = [
        order(0, f"{cents}e-2", sector=name)
        for name, values in groups.items()
        for cents in values
    ]
    orders_df = tables("work_orders", [*rows, order(0, None, sector="pair")])
    positions = quantiles.MEDIAN_POSITIONS | {
        "fifth": quantiles.top_n_start(quantiles.at_fraction(1, 5))
    }
    stats_df = quantiles.compute_order_statistics(
        orders_df, ["sector"], positions
    ).withColumn("median", quantiles.median_value())
    assert stats_df.count() == len(groups)
    for row in stats_df.collect():
        values = sorted(groups[row.sector])
        tail = values[len(values) * 4 // 5 :]
        assert row.median * 100 == int(median(values) + 0.5)
        value, tail_count, tail_value = row.fifth
        assert (value * 100, tail_count, tail_value * 100) == (
            tail[0],
            len(tail),
            sum(tail),
        )


def test_fingerprint_depends_only_on_row_contents(spark):
    def hash_rows(*rows, partitions=1):
        return fingerprint(
            spark.sql(f"SELECT * FROM VALUES {', '.join(rows)}").repartition(partitions)
        ).sha256

    base, other = "('a', 'b')", "('c', string(NULL))"
    assert hash_rows(base, other) == hash_rows(other, base, partitions=3)
    variants = [
        "(NULL, 'c')",
        "('c', '')",
        "('', 'c')",
        f"{other}, {other}",
        f"{other}, {other}, {other}",
    ]
    assert (
        len({hash_rows(base, rows) for rows in [other, *variants]}) == len(variants) + 1
    )


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has yielded its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(
            materialize(spark.range(1).coalesce(1))
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_in_parallel(spark, write_scratch_file),
        ]
        assert all(map(Path.exists, scoped_files))
    assert (
        unscoped_file.exists()
        and write_scratch_file().exists()
        and not any(map(Path.exists, scoped_files))
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(Refused, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(catalog()["monthly_recurrence_matrix"](spark, sample_dir))
    assert (
        "EqualTo(order_type,MANUTENÇÃO)" in plan and "EqualTo(order_year,2022)" in plan
    )
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "order_year",
        "order_month",
        "sector",
        "order_type",
        "asset_label",
    ]


@pytest.mark.parametrize(
    "query", ["form_item_lineage", "audit_form_items", "extraction_summary"]
)
def test_workbooks_are_parsed_once(spark, sample_dir, query):
    assert (
        len(
            re.findall(
                r"^\(\d+\) MapInArrow",
                get_physical_plan(catalog()[query](spark, sample_dir)),
                re.MULTILINE,
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        "scan_landing_files",
        "check_row_constraints",
        "scan_evidence",
        "publish_kpi_views",
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, sample_dir, query):
    assert not re.search(
        r"\bExchange|Python|Arrow",
        get_physical_plan(catalog()[query](spark, sample_dir)),
    )
