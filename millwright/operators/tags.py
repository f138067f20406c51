"""Apply manually maintained tags for an order's documented case and nature. Nothing is inferred from descriptions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from millwright.model import NO_CASE, NOT_ASSESSED


def resolve_tags(tags: DataFrame, column_by_kind: Mapping[str, str]) -> DataFrame:
    """Pivot tags to one row per tagged order, with the highest-priority tag of each kind in `column_by_kind`.

    The lowest rank takes priority, with ties broken by the lowest value.
    """
    kind_col = col("tag_kind")
    sort_key = struct("tag_rank", "tag_value")
    tag_cols = [
        F.min(when(kind_col == kind, sort_key)).tag_value.alias(name)
        for kind, name in column_by_kind.items()
    ]
    return (
        tags.filter(kind_col.isin(*column_by_kind)).groupBy("order_id").agg(*tag_cols)
    )


def with_case_and_nature(orders: DataFrame, tags: DataFrame) -> DataFrame:
    """Add `documented_case` and `nature`, with defaults for untagged orders. The row count is preserved."""
    resolved_tags = resolve_tags(tags, {"case": "documented_case", "nature": "nature"})
    tagged = orders.join(resolved_tags, "order_id", "left")
    return tagged.fillna({"documented_case": NO_CASE, "nature": NOT_ASSESSED})
