"""Metrics per asset label. Labels are free text and are matched exactly, so similar labels are never merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from millwright.functions.codes import month_key
from millwright.functions.money import mean_value, merged_totals, order_totals, percent
from millwright.model import CORRECTIVE, NOT_ASSESSED
from millwright.operators.frames import union_by_name, with_global_aggregates
from millwright.operators.joins import null_safe_join
from millwright.operators.kpis import aggregate_totals
from millwright.operators.quantiles import compute_medians
from millwright.operators.ranking import rank_top_n, with_rank
from millwright.operators.tags import with_case_and_nature

LABEL_KEYS = ("sector", "asset_label")


def _frequency_sort_order() -> list[Column | str]:
    return [desc("order_count"), desc("total_value"), *LABEL_KEYS]


def _largest_order(*columns: str) -> Column:
    """Aggregate to a struct with the id and `columns` of the highest-value order. Ties go to the smallest id."""
    return F.min(struct(-col("total_value"), "order_id", *columns))


def label_stats(orders: DataFrame) -> DataFrame:
    """Return the order count, the total, mean and max value, and the active month count per sector and label."""
    month = month_key(col("order_year"), col("order_month"))
    totals = orders.groupBy(*LABEL_KEYS).agg(
        *order_totals(),
        F.max("total_value").alias("max_value"),
        count_distinct(month).cast("int").alias("active_months"),
    )
    mean = mean_value().alias("mean_value")
    return totals.select(
        *LABEL_KEYS, "order_count", "total_value", mean, "max_value", "active_months"
    )


def rank_label_stats(orders: DataFrame) -> DataFrame:
    """Return `label_stats` with a `label_rank` ordered by count, then value, sector and label."""
    return with_rank(label_stats(orders), "label_rank", _frequency_sort_order())


def top_orders(orders: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-value orders with their descriptions, breaking ties by id."""
    detail_cols = (
        "sector",
        "order_month",
        "asset_label",
        "total_value",
        "defect_text",
        "service_text",
        "parts_text",
    )
    top_orders = rank_top_n(
        orders, "order_rank", [desc("total_value"), "order_id"], limit
    )
    return top_orders.select("order_id", "order_rank", *detail_cols)


def find_singleton_orders(orders: DataFrame) -> DataFrame:
    """Find orders whose label occurs only once in their sector, ranked by value."""
    order = struct(
        "order_id", "order_month", "total_value", "service_text", "parts_text"
    )
    singletons = (
        orders.filter(isnotnull("asset_label"))
        .groupBy(*LABEL_KEYS)
        .agg(count("*").alias("order_count"), first(order).alias("only"))
        .filter(col("order_count") == 1)
        .select(*LABEL_KEYS, "only.*")
    )
    return with_rank(
        singletons, "order_rank", [desc("total_value"), *LABEL_KEYS]
    ).select(
        "order_id",
        "order_rank",
        "order_month",
        *LABEL_KEYS,
        "total_value",
        "service_text",
        "parts_text",
    )


def label_value_profile(orders: DataFrame) -> DataFrame:
    """Profile each sector and label: mean, median, share of total value, and the largest order as an example."""
    totals = orders.groupBy(*LABEL_KEYS).agg(
        *order_totals(),
        F.max("total_value").alias("max_value"),
        _largest_order("service_text").alias("example"),
    )
    profiles = null_safe_join(totals, compute_medians(orders, LABEL_KEYS), LABEL_KEYS)
    return with_global_aggregates(profiles, *order_totals(), of=orders).select(
        *LABEL_KEYS,
        "order_count",
        "total_value",
        mean_value().alias("mean_value"),
        "median_value",
        "max_value",
        percent(col("total_value"), col("overall.total_value")).alias("value_pct"),
        col("example.order_id").alias("example_order_id"),
        col("example.service_text").alias("example_text"),
    )


def list_orders_by_label(orders: DataFrame) -> DataFrame:
    """List the orders for each sector and label, one row per order to avoid unbounded lists in a single cell."""
    return orders.select(*LABEL_KEYS, "order_id", "total_value")


def compute_label_frequencies(orders: DataFrame) -> DataFrame:
    """Compute the distribution of orders per label, with the label count and order totals for each frequency."""
    label_totals = aggregate_totals(
        orders.filter(isnotnull("asset_label")), "asset_label"
    )
    frequencies = label_totals.groupBy(
        col("order_count").alias("orders_per_label")
    ).agg(count("*").alias("label_count"), *merged_totals())
    total_labels = col("overall.label_count")
    return with_global_aggregates(
        frequencies, F.sum("label_count").alias("label_count"), *merged_totals()
    ).select(
        *frequencies.columns,
        total_labels.alias("all_labels"),
        percent(col("label_count"), total_labels).alias("label_pct"),
    )


def priority_shortlist(
    orders: DataFrame, tags: DataFrame, limit: int = 20
) -> DataFrame:
    """Return metrics for the top labels by order count or total value, and for the labels of the largest orders."""
    label_totals = aggregate_totals(orders, *LABEL_KEYS)
    rankings = {
        "by_frequency": label_totals.orderBy(*_frequency_sort_order()),
        "by_value": label_totals.orderBy(
            desc("total_value"), *LABEL_KEYS, "order_count"
        ),
        "by_large_order": orders.orderBy(desc("total_value"), "order_id"),
    }
    candidates = [
        df.limit(limit).select(*LABEL_KEYS, lit(reason).alias("reason"))
        for reason, df in rankings.items()
    ]
    reason_flags = [
        bool_or(col("reason") == reason).alias(reason) for reason in rankings
    ]
    # Safe to broadcast: at most 3 * `limit` rows.
    shortlist = broadcast(
        union_by_name(*candidates).groupBy(*LABEL_KEYS).agg(*reason_flags)
    )
    return (
        with_case_and_nature(null_safe_join(orders, shortlist, LABEL_KEYS), tags)
        .groupBy(*LABEL_KEYS, *rankings)
        .agg(
            *order_totals(),
            count_if(col("nature") == CORRECTIVE).alias("corrective_count"),
            count_if(col("nature") == NOT_ASSESSED).alias("unassessed_count"),
            _largest_order().order_id.alias("largest_order_id"),
        )
    )


def unrounded_mean() -> Column:
    """Return `total_value / order_count` as a double. Dividing whole cents keeps equal means exactly equal."""
    return (col("total_value") * 100).cast("double") / (col("order_count") * 100)


def with_z_scores(rows: DataFrame, **metrics: Column) -> DataFrame:
    """Add each metric's z-score over all rows, using the population standard deviation. Constant metrics score 0."""
    stat_exprs = [
        struct(
            avg(metric.cast("double")).alias("mean"),
            stddev_pop(metric.cast("double")).alias("deviation"),
            (F.min(metric) < F.max(metric)).alias("varies"),
        ).alias(name)
        for name, metric in metrics.items()
    ]

    def z_score(metric: Column, stats: Column) -> Column:
        score = try_divide(metric.cast("double") - stats.mean, stats.deviation)
        return coalesce(when(stats.varies, score), lit(0.0))

    scores = {
        name: z_score(metric, col("overall")[name]) for name, metric in metrics.items()
    }
    return with_global_aggregates(rows, *stat_exprs).withColumns(scores).drop("overall")


def zscore_index(orders: DataFrame) -> DataFrame:
    """Score each label by the sum of its z-scores for count, value and mean value."""
    scored = with_z_scores(
        aggregate_totals(orders.filter(isnotnull("asset_label")), "asset_label"),
        z_count=col("order_count"),
        z_value=col("total_value"),
        z_mean=unrounded_mean(),
    )
    return scored.withColumn("score", col("z_count") + col("z_value") + col("z_mean"))
