"""Check that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from millwright.errors import Refused
from millwright.queries import catalog
from millwright.sources.storage import VersionStore
from millwright.sources.tables import SCHEMAS
from millwright.streaming import jobs
from millwright.streaming.backfill import stream_folder
from millwright.streaming.tables import StreamTable, keep_latest
from tests.support.ahead import started_ahead
from tests.support.compare import assert_rows
from tests.support.stops import InjectedError, stopped_at
from tests.support.tables import (
    NOON,
    arrow_table,
    code,
    landing_file,
    order,
    record,
    tree_state,
)
from tests.support.workbooks import form

# Query name -> (source table, row factory for the nth file, SQL expression that counts those rows in the result).
INCREMENTAL_CASES = {
    "stream_gold_totals": ("work_orders", order, "sum(order_count)"),
    "stream_form_upsert": (
        "lake_files",
        lambda n: landing_file(f"{n}.xlsx", form(n, (1, "EIXO", 5, 5))),
        "count(*)",
    ),
    "stream_landing_arrivals": (
        "lake_files",
        lambda n: landing_file(f"{n}.xlsx", b""),
        "sum(invalid_files)",
    ),
    "stream_run_monitor": (
        "run_evidence",
        lambda n: record("r", f"AB0{n}"),
        "sum(documented_stages)",
    ),
}


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("growing")

    def run_incrementally(name: str) -> list[int]:
        (table, make_row, count_expr), counts = INCREMENTAL_CASES[name], []
        source_dir = root / name / f"{table}.parquet"
        source_dir.mkdir(parents=True)
        for file_index in range(3):
            pq.write_table(
                arrow_table([make_row(file_index)], SCHEMAS[table]),
                source_dir / f"{file_index}.parquet",
            )
            result_df = catalog()[name](
                spark, str(root / name), str(root / name / "out")
            )
            counts.append(result_df.selectExpr(count_expr).first()[0])
        return counts

    with started_ahead(request, run_incrementally) as futures:
        yield futures


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes each list of rows as a source file and streams one file per micro-batch."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def add_batches(table, *batches):
        for rows in batches:
            pq.write_table(
                arrow_table(rows, SCHEMAS[table]),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        return stream_folder(spark, str(source_dir), table, files_per_batch=1)

    return add_batches


@pytest.mark.parametrize("moment", ["before its pointer", "after its pointer"])
def test_interrupted_batch_is_applied_exactly_once(
    arrive, tmp_path, monkeypatch, moment
):
    orders_stream = arrive(
        "work_orders", [order(1)], [order(2), order(3, month=2)], [order(4, "-2.50")]
    )
    original_publish = VersionStore.publish

    def fail_on_second_batch(store, number, **pointer):
        if number != 1 or moment == "after its pointer":
            original_publish(store, number, **pointer)
        if number == 1:
            raise InjectedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(VersionStore, "publish", fail_on_second_batch)
        jobs.follow_gold_totals(orders_stream, str(tmp_path / "out")).result()
    totals_df = jobs.follow_gold_totals(orders_stream, str(tmp_path / "out")).result()
    assert_rows(
        totals_df.select("order_month", "order_count", "total_value"),
        [(1, 3, 17.5), (2, 1, 10)],
    )


def test_upsert_keeps_latest_valid_form_regardless_of_arrival_order(
    spark, arrive, tmp_path
):
    def make_form_version(name, value, day, total=None):
        return landing_file(
            f"{name}.xlsx",
            form(1, (1, "EIXO", value, total or value)),
            1,
            NOON + timedelta(days=day),
        )

    output_dir = str(tmp_path / "out")
    files_stream = arrive(
        "lake_files",
        [make_form_version("b", 20, 5), make_form_version("broken", 99, 9, total=1)],
    )
    with stopped_at(
        StreamTable, "add_batch", lambda table, *_: table.root.endswith("quarantine")
    ):
        jobs.follow_forms(files_stream, output_dir).result()
    files_stream = arrive(
        "lake_files", [make_form_version("older", 10, 1), make_form_version("a", 30, 5)]
    )
    latest_df = jobs.follow_forms(files_stream, output_dir).result()
    assert_rows(
        latest_df.select("order_id", "total_value", "version_count"), [(code(1), 20, 3)]
    )
    assert_rows(
        StreamTable(spark, f"{output_dir}/quarantine").read().drop("file_path"),
        [("arithmetic", 36)],
    )


def test_run_is_incomplete_until_all_stage_records_arrive(arrive, tmp_path):
    def process_stages(*stages):
        evidence_stream = arrive(
            "run_evidence", [record("r", stage) for stage in stages]
        )
        return (
            jobs.follow_runs(evidence_stream, str(tmp_path / "out"))
            .result()
            .select("next_stage", "run_state")
        )

    assert_rows(process_stages("AB04", "AB00", "AB03"), [("AB01", "incomplete")])
    assert_rows(process_stages("AB02", "AB01", "GO01"), [(None, "approved")])
    assert not (tmp_path / "out" / "checkpoint" / "state").exists()


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, sample_dir, tmp_path
):
    first_run_rows = catalog()["stream_gold_totals"](
        spark, sample_dir, str(tmp_path)
    ).collect()
    (table_dir,) = tmp_path.rglob("table")
    state_before = tree_state(table_dir)
    assert VersionStore(spark, str(table_dir)).latest()["number"] >= 2
    assert_rows(
        catalog()["stream_gold_totals"](spark, sample_dir, str(tmp_path)),
        first_run_rows,
    )
    assert tree_state(table_dir) == state_before


@pytest.mark.parametrize("name", INCREMENTAL_CASES)
def test_resumed_query_ingests_all_new_files(resumed, name):
    assert resumed[name].result() == [1, 2, 3]


def test_version_store_returns_latest_pointer(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    assert store.latest() is None
    for version in range(10):
        store.publish(version)
        assert store.latest() == {"number": version}


def test_folders_are_compacted_as_batches_accumulate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("millwright.streaming.tables._FOLDERS_PER_MERGE", 2)
    table = StreamTable(spark, str(tmp_path), keep_latest(["key"]))
    for batch_id in range(5):
        table.add_batch(
            spark.sql(f"SELECT nullif({batch_id} % 3, 2) AS key, {batch_id} AS value"),
            batch_id,
        )
    assert_rows(table.read(), [(0, 3), (1, 4), (None, 2)])
    assert [
        folder["generation"]
        for folder in VersionStore(spark, table.root).latest()["folders"]
    ] == [2, 0]
    with pytest.raises(Refused, match="lacks batch 8"):
        table.add_batch(table.read(), 9)
