"""Streaming jobs. Each stores its table and checkpoint under `output` and resumes from that checkpoint.

No job sets a watermark, so late orders and forms are never dropped. By default a job processes all available
data and stops; pass a `trigger` such as `{"processingTime": "1 minute"}` to keep it running.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from millwright.model import GOLD_KEYS, REPORT_YEAR
from millwright.operators import forms
from millwright.operators.kpis import gold_totals
from millwright.operators.landing import get_arrivals, count_daily_arrivals
from millwright.operators.runs import merged_outcomes, run_states, get_stage_outcomes
from millwright.streaming.tables import StreamTable, keep_latest

Trigger = Mapping[str, object] | None

_CURRENT_FORM_COLUMNS = (
    "file_path",
    "modified_at",
    "month_name",
    "order_type",
    "asset_label",
    "item_count",
    "total_value",
)


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and its sink table."""

    query: StreamingQuery
    table: StreamTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the sink table."""
        self.query.awaitTermination()
        return self.table.read()


def follow_gold_totals(
    orders: DataFrame, output: str, trigger: Trigger = None
) -> StreamJob:
    """Maintain Gold totals from a stream of Silver orders. The state is one row per Gold group."""
    return _start_aggregate_job(gold_totals(orders), GOLD_KEYS, output, trigger)


def follow_arrivals(
    files: DataFrame, output: str, trigger: Trigger = None, year: int = REPORT_YEAR
) -> StreamJob:
    """Maintain daily workbook arrival counts from a stream of files. The state is one row per day and month."""
    counts_df = count_daily_arrivals(get_arrivals(files), year)
    return _start_aggregate_job(
        counts_df, ["arrival_day", "order_month"], output, trigger
    )


def follow_runs(evidence: DataFrame, output: str, trigger: Trigger = None) -> StreamJob:
    """Maintain each run's status from a stream of evidence records. State is kept in the sink table, not in memory."""
    runs_table = StreamTable(
        evidence.sparkSession, f"{output}/table", merged_outcomes, run_states
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        runs_table.add_batch(merged_outcomes(batch_df), batch_id)

    return StreamJob(
        _start_query(
            get_stage_outcomes(evidence), "append", write_batch, output, trigger
        ),
        runs_table,
    )


def follow_forms(files: DataFrame, output: str, trigger: Trigger = None) -> StreamJob:
    """Upsert one row per order from a stream of files, and append rejected forms to `output`/quarantine.

    The form with the latest modification time is retained, regardless of arrival order. State is kept in the
    sink table, so memory usage does not grow with the number of orders.
    """
    orders_table = StreamTable(files.sparkSession, f"{output}/table", _get_latest_forms)
    quarantine_table = StreamTable(files.sparkSession, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            accepted_df = batch_df.filter(forms.is_accepted()).withColumns(
                {"version_count": lit(1), "batch_id": lit(batch_id)}
            )
            orders_table.add_batch(_get_latest_forms(accepted_df), batch_id)
            quarantine_table.add_batch(forms.rejected_forms(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    parsed_df = forms.consolidate_items(forms.read_forms(files))
    projected_df = parsed_df.select(
        "order_id", *_CURRENT_FORM_COLUMNS, "status", "error", "error_row"
    )
    return StreamJob(
        _start_query(projected_df, "append", write_batch, output, trigger), orders_table
    )


def _get_latest_forms(versions: DataFrame) -> DataFrame:
    latest = max_by(struct(*_CURRENT_FORM_COLUMNS), struct("modified_at", "file_path"))
    return (
        versions.groupBy("order_id")
        .agg(
            latest.alias("form"),
            F.sum("version_count").alias("version_count"),
            F.max("batch_id").alias("batch_id"),
        )
        .select("order_id", "form.*", "version_count", "batch_id")
    )


def _start_aggregate_job(
    totals_df: DataFrame, keys: Sequence[str], output: str, trigger: Trigger
) -> StreamJob:
    table = StreamTable(totals_df.sparkSession, f"{output}/table", keep_latest(keys))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark only commits a batch's state if the batch is evaluated, so evaluate replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add_batch(batch_df, batch_id)

    return StreamJob(
        _start_query(totals_df, "update", write_batch, output, trigger), table
    )


def _start_query(
    df: DataFrame, mode: str, write_batch: Callable, output: str, trigger: Trigger
) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.option("checkpointLocation", f"{output}/checkpoint").start()
