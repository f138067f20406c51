"""Session-scoped temporary views for SQL users and dashboards. Publishing them does not modify any table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millwright.errors import require
from millwright.model import REPORT_YEAR
from millwright.operators import kpis, labels, maintenance
from millwright.operators.star import build_order_view
from millwright.operators.tags import with_case_and_nature
from millwright.operators.totals import Totals, measure_population, measure_totals
from millwright.session import run_in_parallel
from millwright.sources.warehouse import Star

logger = logging.getLogger(__name__)

ORDER_VIEW = "order_view"
KPI_VIEWS = {
    "kpis_overall": kpis.overall_kpis,
    "kpis_by_month": kpis.monthly_kpis,
    "kpis_by_type_sector": kpis.type_sector_kpis,
}
MAINTENANCE_VIEW = "maintenance_orders"
NATURE_VIEW = "maintenance_natures"


def publish_view(
    spark: SparkSession,
    name: str,
    source_view: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Create or replace the temporary view `name` by applying `transform` to `source_view`, which must exist."""
    require(
        spark.catalog.tableExists(source_view),
        f"the view {name} needs the view {source_view}",
    )
    transform(spark.table(source_view)).createOrReplaceTempView(name)


def publish_kpi_views(star: Star, expected: Totals | None) -> DataFrame:
    """Publish the six star schema tables, the denormalized order view and its three KPI views. Return the order view.

    Raises if the fact table totals do not match `expected`. Pass None to skip this validation and log a warning.
    """
    _validate_totals(star.fact, expected, "the fact table")
    return _define_kpi_views(star, build_order_view(star))


def publish_maintenance_views(
    orders: DataFrame,
    tags: DataFrame,
    expected: Totals | None,
    expected_maintenance: Totals | None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish the six maintenance views for `year` and return the maintenance orders with their case and nature.

    Raises if the overall or maintenance totals do not match the expected ones, or if joining the tags changes the rows,
    ids or total value. Pass None for either expected total to skip that validation and log a warning.
    """
    _validate_maintenance_totals(orders, tags, expected, expected_maintenance, year)
    return _define_maintenance_views(orders, tags, year)


def publish_all_views(
    star: Star,
    tags: DataFrame,
    expected: Totals,
    expected_maintenance: Totals,
    year: int = REPORT_YEAR,
) -> None:
    """Publish the KPI and maintenance views for a star schema. Nothing is published if any total fails validation."""
    orders_df = build_order_view(star)
    _validate_maintenance_totals(orders_df, tags, expected, expected_maintenance, year)
    _define_maintenance_views(_define_kpi_views(star, orders_df), tags, year)


def _define_kpi_views(star: Star, orders: DataFrame) -> DataFrame:
    spark = orders.sparkSession
    star.fact.createOrReplaceTempView("order_fact")
    for name, dimension_df in star.members.items():
        dimension_df.createOrReplaceTempView(f"dim_{name}")
    orders.createOrReplaceTempView(ORDER_VIEW)
    for name, transform in KPI_VIEWS.items():
        publish_view(spark, name, ORDER_VIEW, transform)
    return spark.table(ORDER_VIEW)


def _define_maintenance_views(
    orders: DataFrame, tags: DataFrame, year: int
) -> DataFrame:
    spark = orders.sparkSession
    maintenance.filter_maintenance_orders(orders, year).createOrReplaceTempView(
        MAINTENANCE_VIEW
    )
    for name, source_view, transform in (
        ("maintenance_by_label", MAINTENANCE_VIEW, labels.label_stats),
        (
            "maintenance_by_month_sector",
            MAINTENANCE_VIEW,
            maintenance.month_sector_totals,
        ),
        (NATURE_VIEW, MAINTENANCE_VIEW, lambda df: with_case_and_nature(df, tags)),
        ("maintenance_cases", NATURE_VIEW, lambda df: df.drop("nature")),
        ("maintenance_nature_kpis", NATURE_VIEW, maintenance.nature_kpis),
    ):
        publish_view(spark, name, source_view, transform)
    return spark.table(NATURE_VIEW)


def _validate_maintenance_totals(
    orders: DataFrame,
    tags: DataFrame,
    expected: Totals | None,
    expected_maintenance: Totals | None,
    year: int,
) -> None:
    maintenance_df = maintenance.filter_maintenance_orders(orders, year)
    stats_before, stats_after, _ = run_in_parallel(
        orders.sparkSession,
        lambda: measure_population(maintenance_df),
        lambda: measure_population(with_case_and_nature(maintenance_df, tags)),
        lambda: _validate_totals(orders, expected, "the table of all orders"),
    )
    _validate_expected(stats_before[0], expected_maintenance, "maintenance")
    require(
        stats_before == stats_after,
        "tagging changed the number or the value of the maintenance orders",
    )


def _validate_totals(
    orders: DataFrame, expected: Totals | None, dataset_name: str
) -> None:
    _validate_expected(expected and measure_totals(orders), expected, dataset_name)


def _validate_expected(
    actual: Totals | None, expected: Totals | None, dataset_name: str
) -> None:
    if expected is None:
        logger.warning(
            "%s is published without a check of its totals, as none were given",
            dataset_name,
        )
    require(expected in (None, actual), f"{dataset_name} has {actual}, not {expected}")
