"""Profile and clean the ids, months, text and numbers of a manually maintained annual sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    lit,
    upper,
    when,
)

from millwright.functions.amounts import amount, to_exact_decimal
from millwright.functions.codes import (
    is_order_code,
    month_key,
    month_number,
    order_code,
)
from millwright.functions.digests import row_hash
from millwright.functions.rules import all_of, first_failed_rule
from millwright.functions.text import folded, is_blank, is_one_of, trim_to_null
from millwright.model import (
    MONEY_TYPE,
    MONTH_NAMES,
    NUMBER_SCALES,
    REPORT_YEAR,
    SECTORS,
)
from millwright.operators.frames import with_columns_evaluated_once, with_total_group
from millwright.operators.joins import join_lookup, materialize_if_large

CLASSIFIED_DOMAINS = {"month_name": MONTH_NAMES, "sector": SECTORS}


def get_data_columns(sheet: DataFrame) -> list[str]:
    """Return all column names except the row number."""
    return [name for name in sheet.columns if name != "row_no"]


def drop_blank_rows(sheet: DataFrame) -> DataFrame:
    """Drop rows in which every data column is blank."""
    # Checking the id first short-circuits for nearly every row, which avoids concatenating all its cells.
    return sheet.filter(~is_blank("order_id") | ~is_blank(*get_data_columns(sheet)))


def _trim_and_upper(column_name: str) -> Column:
    return upper(trim_to_null(column_name)).alias(column_name)


def profile_sheet(sheet: DataFrame) -> DataFrame:
    """Count rows, distinct ids and missing ids for each month spelling and for the whole sheet."""
    normalized = drop_blank_rows(sheet).select(
        "row_no", _trim_and_upper("month_name"), _trim_and_upper("order_id")
    )
    return (
        with_total_group(normalized, "month_name")
        .groupBy("is_total", "month_name")
        .agg(
            count("row_no").alias("row_count"),
            count_distinct("order_id").alias("distinct_ids"),
            (count("row_no") - count("order_id")).alias("blank_ids"),
        )
    )


def parse_numeric_cells(sheet: DataFrame) -> DataFrame:
    """Return one row per numeric cell, parsed leniently and strictly, and rounded to cents half-even and half-up."""
    text = col("text")
    lenient_value = col("amount")
    strict_value = col("strict")
    cells = sheet.unpivot("row_no", list(NUMBER_SCALES), "field", "text")
    parsed = with_columns_evaluated_once(
        cells,
        amount=amount(text),
        strict=to_exact_decimal(text, NUMBER_SCALES["quantity"]),
    )
    fits_scale = (col("field") == "quantity") | (
        strict_value == strict_value.cast(MONEY_TYPE)
    )
    return parsed.select(
        "row_no",
        "field",
        "amount",
        first_failed_rule(
            {"missing": is_blank(text), "invalid": lenient_value.isNull()}
        ).alias("error"),
        when(lenient_value.isNotNull() & fits_scale, strict_value).alias("exact_value"),
        bround(lenient_value, 2).cast(MONEY_TYPE).alias("money_half_even"),
        lenient_value.cast(MONEY_TYPE).alias("money_half_up"),
    )


def normalize_text_columns(sheet: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return each row's order code and month, plus its label and description in trimmed and normalized form."""
    month = month_number(_trim_and_upper("month_name"))
    return sheet.select(
        "row_no",
        order_code("order_id").alias("order_code"),
        month.alias("order_month"),
        month_key(lit(year), month).alias("month_key"),
        trim_to_null("asset_label").alias("asset_label"),
        trim_to_null("service_text").alias("service_text"),
        folded("asset_label").alias("asset_folded"),
        folded("service_text").alias("service_folded"),
    )


def find_duplicate_ids(sheet: DataFrame) -> DataFrame:
    """Return every row with a duplicate normalized id, flagging whether all rows with that id are identical.

    Rows are compared by a 128-bit hash, so that only ids and hashes are shuffled.
    """
    content_hash = row_hash(
        [name for name in get_data_columns(sheet) if name != "order_id"]
    )
    normalized = sheet.withColumn("order_id", _trim_and_upper("order_id")).filter(
        isnotnull("order_id")
    )
    groups = normalized.groupBy("order_id").agg(
        count("*").alias("group_size"),
        F.min("row_no").alias("first_row_no"),
        all_of(
            F.min(hash_part) == F.max(hash_part) for hash_part in content_hash
        ).alias("identical"),
    )
    duplicates = materialize_if_large(groups.filter(col("group_size") > 1))
    return join_lookup(
        normalized.select("row_no", "order_id"),
        duplicates,
        ["order_id"],
        row_id="row_no",
    )


def find_malformed_ids(sheet: DataFrame) -> DataFrame:
    """Return rows whose id is not exactly an order code, with the failed rule and a suggested id."""
    order_id = col("order_id")
    rule = first_failed_rule(
        {
            "blank_row": is_blank(*get_data_columns(sheet)),
            "blank_id": is_blank(order_id),
            "padded_id": is_order_code(trim_to_null(order_id)),
        },
        otherwise="bad_id",
    )
    return sheet.filter(~is_order_code(order_id)).select(
        "row_no",
        rule.alias("rule"),
        "order_id",
        order_code(order_id).alias("suggested_id"),
    )


def profile_domains(
    sheet: DataFrame, domains: dict[str, Sequence[str]] = CLASSIFIED_DOMAINS
) -> DataFrame:
    """Count each value of the columns in `domains` and validate it against the allowed values.

    For an invalid value, `suggested_value` is the allowed value it matches ignoring case and whitespace, if any.
    """
    field, value = col("field"), col("value")
    counts = (
        sheet.unpivot("row_no", list(domains), "field", "value")
        .groupBy("field", "value")
        .agg(count("*").alias("row_count"), F.min("row_no").alias("first_row_no"))
    )
    allowed_values = coalesce(
        *(when(field == name, lit(list(values))) for name, values in domains.items())
    )
    is_allowed = coalesce(
        *(
            when(field == name, is_one_of(value, values))
            for name, values in domains.items()
        )
    )
    suggestion = get(
        F.filter(allowed_values, lambda candidate: folded(candidate) == folded(value)),
        0,
    )
    return counts.withColumns(
        {"allowed": is_allowed, "suggested_value": when(~is_allowed, suggestion)}
    )
