"""Verify that the Silver and Gold outputs of archived runs are reproducible from their approved inputs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from millwright.model import (
    GOLD_LAYER,
    ORDER_COLUMNS,
    REPORT_YEAR,
    REPRODUCTION_STAGE,
    SILVER_LAYER,
    Layer,
)
from millwright.operators import archives, reproduction
from millwright.operators.frames import get_lake_key_columns
from millwright.operators.kpis import gold_totals
from millwright.operators.manifests import build_file_manifest
from millwright.session import run_in_parallel
from millwright.sources.scratch import materialize
from millwright.sources.workspace import StageResult, Workspace


def reproduce_runs(
    workspace: Workspace,
    files: DataFrame,
    evidence: DataFrame,
    run_id: str | None = None,
    year: int = REPORT_YEAR,
) -> StageResult:
    """Rebuild both layers for each run that passes the Silver quality gate and diff them against the stored rows.

    Writes the tables `refused_runs` and `unusable_snapshots` (with reasons), `quarantine` (invalid rows), the rebuilt
    `silver` and `gold`, and `differences`. Returns a verdict per run. The stage is approved if there is at least one
    run, none is rejected and all are reproduced. Archives are never modified.
    """
    spark = workspace.spark
    stage = workspace.begin(REPRODUCTION_STAGE, run_id)
    run_keys = [*get_lake_key_columns(files), "run_id"]
    gate_df = materialize(archives.silver_gate(build_file_manifest(files), evidence))
    is_admitted = col("verdict") == "admitted"
    runs_df = gate_df.filter(is_admitted).select(*run_keys)
    rejected = stage.save(
        "refused_runs",
        gate_df.filter(~is_admitted).select(*run_keys, col("verdict").alias("reason")),
    )

    def rebuild_layers() -> tuple[DataFrame, dict[Layer, DataFrame]]:
        typed_df = materialize(
            reproduction.rebuild_typed_rows(files, rejected.rows, year)
        )
        valid_df = typed_df.filter(isnull("error")).select(*run_keys, *ORDER_COLUMNS)
        invalid_df = typed_df.filter(isnotnull("error")).select(
            *run_keys, "row_no", "error", "order_id"
        )
        tables = {
            "quarantine": invalid_df,
            "silver": valid_df,
            "gold": gold_totals(valid_df, *run_keys),
        }
        quarantine, silver, gold = run_in_parallel(
            spark, *(partial(stage.save, *table) for table in tables.items())
        )
        return quarantine.rows, {SILVER_LAYER: silver.rows, GOLD_LAYER: gold.rows}

    def diff_layer(layer: Layer) -> DataFrame:
        comparable_runs_df = runs_df.join(
            unusable.rows.filter(col("layer") == layer.name), run_keys, "left_anti"
        )
        return reproduction.find_unmatched_rows(
            rebuilt[layer],
            archives.admitted_rows(snapshots[layer]),
            comparable_runs_df,
            layer,
        )

    def map_layers(func) -> dict[Layer, DataFrame]:
        layers = SILVER_LAYER, GOLD_LAYER
        return dict(
            zip(
                layers,
                run_in_parallel(spark, *(partial(func, layer) for layer in layers)),
                strict=True,
            )
        )

    def read_layer(layer: Layer) -> DataFrame:
        return archives.open_snapshots(
            files, evidence, layer, check_run_id=layer == SILVER_LAYER
        )

    (quarantine_df, rebuilt), snapshots = run_in_parallel(
        spark, rebuild_layers, partial(map_layers, read_layer)
    )
    reasons = {
        layer: reproduction.find_unusable_snapshots(runs_df, chunks_df)
        for layer, chunks_df in snapshots.items()
    }
    unusable = stage.save("unusable_snapshots", reproduction.union_layers(reasons))
    unmatched = stage.save(
        "differences", reproduction.union_layers(map_layers(diff_layer))
    )
    verdicts_df = reproduction.compute_reproduction_verdicts(
        runs_df, quarantine_df, rebuilt[GOLD_LAYER], unmatched.rows, unusable.rows
    )
    verdicts = stage.save("runs", verdicts_df, failed=count_if(~col("reproduced")))
    problem_count = rejected.count + verdicts.figures["failed"]
    is_approved = verdicts.count > 0 and not problem_count
    return stage.finish(
        verdicts.rows, is_approved, execucoes=verdicts.count, problemas=problem_count
    )
