"""Analysis of the spare parts mentioned in orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    desc,
    explode,
    isnotnull,
    split,
    transform,
    upper,
)

from millwright.functions.money import money_sum
from millwright.functions.text import trim_whitespace
from millwright.operators.kpis import aggregate_totals
from millwright.operators.ranking import with_rank


def parts_term_ranking(orders: DataFrame) -> DataFrame:
    """Split `parts_text` on commas and semicolons, and rank the terms by the value of the orders that mention them.

    An order's full value is attributed to each of its terms, so the rows do not sum to the table's total. Orders
    are pre-aggregated by `parts_text` because the column has low cardinality.
    """
    terms = array_distinct(
        transform(
            split(upper("parts_text"), "[,;]"), lambda term: trim_whitespace(term)
        )
    )
    totals = (
        aggregate_totals(orders.filter(isnotnull("parts_text")), "parts_text")
        .withColumn("term", explode(array_remove(terms, "")))
        .groupBy("term")
        .agg(
            F.sum("order_count").alias("order_count"),
            money_sum().alias("associated_value"),
        )
    )
    return with_rank(totals, "term_rank", [desc("associated_value"), "term"])
