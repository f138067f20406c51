"""Status, lineage and audit queries over past runs, computed for all runs at once from the evidence table.

A run has at most one record per stage, so per-run groups are small. Corrupt records never count as evidence.
"""

from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    substring_index,
    when,
)

from millwright.functions.files import starts_with_any
from millwright.functions.rules import all_of, any_of, first_failed_rule
from millwright.functions.text import is_one_of
from millwright.model import (
    APPROVED,
    CLASSIFICATION_CHECK_STAGE,
    FAILED,
    FINISHED_APPROVED,
    FINISHED_WITH_FINDINGS,
    GOLD_STAGE,
    INVENTORY_STAGE,
    MONEY_TYPE,
    REBUILD_STAGE,
    SILVER_STAGE,
    SOURCE_CHECK_STAGE,
    SOURCE_STAGES,
    SOURCE_SUMMARY_STAGE,
    WAREHOUSE_CHECK_STAGE,
)
from millwright.operators.evidence import as_count, parse_evidence, get_readable_records
from millwright.operators.frames import get_lake_key_columns
from millwright.operators.joins import join_lookup, materialize_if_large
from millwright.sources.scratch import materialize

AUDIT_CHECKS = ("silver_ok", "gold_ok", "replica_ok", "warehouse_ok")

# The fields in which each stage records its row count, total value and list of findings.
_ROW_COUNT_FIELDS = {
    INVENTORY_STAGE: "documentos_validos",
    REBUILD_STAGE: "linhas_geradas",
    SOURCE_CHECK_STAGE: "linhas_geradas",
    CLASSIFICATION_CHECK_STAGE: "linhas_manual",
    SILVER_STAGE: "linhas",
    GOLD_STAGE: "os_registradas",
    WAREHOUSE_CHECK_STAGE: "linhas_fato",
}
_VALUE_FIELDS = {
    REBUILD_STAGE: "valor_total_gerado",
    SILVER_STAGE: "custo_total_brl",
    GOLD_STAGE: "valor_registrado_brl",
    WAREHOUSE_CHECK_STAGE: "soma_sql_brl",
}
_FINDING_FIELDS = {
    SOURCE_CHECK_STAGE: "erros",
    CLASSIFICATION_CHECK_STAGE: "divergencias",
    WAREHOUSE_CHECK_STAGE: "divergencias",
}
# Some stages record a second count of the same rows, used as a cross-check.
_RECOUNT_FIELDS = {
    SOURCE_CHECK_STAGE: "documentos_landing",
    SILVER_STAGE: "os_distintas",
}
# The fields in which a stage records its input hash and its output hash or path.
_INPUT_HASH_FIELDS = {
    CLASSIFICATION_CHECK_STAGE: "sha256_origem",
    SILVER_STAGE: "sha256_classificacao",
}
_OUTPUT_FIELDS = {
    SOURCE_CHECK_STAGE: "planilha_sha256",
    CLASSIFICATION_CHECK_STAGE: "sha256_manual",
    SILVER_STAGE: "parquet",
}
# Issues that an inventory can report, other than a row count mismatch with the legacy table.
_INVENTORY_ISSUE_FIELDS = (
    "erro_leitura_anual",
    "arquivos_invalidos",
    "arquivos_sem_codigo",
    "nomes_repetidos",
    "codigos_repetidos",
)
# The fields that the lineage check and the audit read.
_LINEAGE_FIELDS = (
    *(
        "status",
        "etapas",
        "parquet",
        "planilha_sha256",
        "sha256_origem",
        "sha256_manual",
        "sha256_classificacao",
    ),
    *(
        "documentos_validos",
        "linhas_anual",
        "linhas_geradas",
        "documentos_landing",
        "linhas_manual",
    ),
    *("linhas", "os_distintas"),
    *_INVENTORY_ISSUE_FIELDS,
)
_WAREHOUSE_COUNT_FIELDS = (
    "linhas_silver",
    "linhas_fato",
    "linhas_join",
    "os_distintas_sql",
)
_AUDIT_FIELDS = (
    *(
        "status",
        "source_run",
        "parquet",
        "sha256_parquet",
        "linhas",
        "os_distintas",
        "custo_total_brl",
    ),
    *(
        "os_registradas",
        "valor_registrado_brl",
        "soma_silver_brl",
        "soma_sql_brl",
        "divergencias",
        "erro",
    ),
    *_WAREHOUSE_COUNT_FIELDS,
)
_MAX_PREFIXES = 50

# Per-run aggregates over the `_build_lineage_links` output, and the SQL that picks the first matching verdict.
_LINEAGE_AGGREGATES = (
    f"max(remark) FILTER (WHERE stage = '{SOURCE_SUMMARY_STAGE}') AS summary",
    f"max(remark) FILTER (WHERE stage = '{INVENTORY_STAGE}') AS inventory",
    " AND ".join(f"any(stage = '{stage}')" for stage in SOURCE_STAGES)
    + " AS has_all_stages",
    f"every(rows IS NOT NULL OR stage = '{SOURCE_SUMMARY_STAGE}') AND min(rows) = max(rows) AS counts_agree",
    " AND ".join(
        f"max(output) FILTER (WHERE stage = '{upstream}') = max(input) FILTER (WHERE stage = '{downstream}')"
        for upstream, downstream in pairwise(_OUTPUT_FIELDS)
    )
    + " AS hashes_agree",
    f"max(output) FILTER (WHERE stage = '{SILVER_STAGE}') AS file_path",
)
_LINEAGE_VERDICT_SQL = """CASE
    WHEN NOT has_all_stages THEN 'incomplete'
    WHEN summary != 'approved' THEN summary
    WHEN inventory = 'inventory_failed' THEN inventory
    WHEN counts_agree IS NOT TRUE THEN 'counts_differ'
    WHEN hashes_agree IS NOT TRUE THEN 'hashes_differ'
    WHEN is_stored IS NULL THEN 'silver_missing'
    ELSE inventory
END"""

# Maps each stage to named column expressions over one of its records.
StageColumns = Mapping[str, Mapping[str, Column]]


def _field(name: str) -> Column:
    return col(f"body.{name}")


def _is_approved() -> Column:
    return _field("status") == APPROVED


def _steps() -> Column:
    """Return the array of stage entries in a run's summary."""
    return _field("etapas")


def _latest_steps() -> Column:
    """Deduplicate `_steps` by stage, keeping the last entry for each."""

    def upsert_step(acc: Column, step: Column) -> Column:
        return array_append(
            F.filter(acc, lambda existing: ~existing.etapa.eqNullSafe(step.etapa)), step
        )

    return aggregate(_steps(), F.slice(_steps(), 1, 0), upsert_step)


def _has_all_stages(steps: Column) -> Column:
    return sort_array(array_distinct(steps.etapa)) == lit(list(SOURCE_STAGES))


def _by_stage(values: Mapping[str, Column]) -> Column:
    """Select the entry in `values` for the record's stage, or null if there is none."""
    stage = col("stage")
    return coalesce(*(when(stage == code, value) for code, value in values.items()))


def _all_equal(first: Column, *others: Column) -> Column:
    return all_of(first == other for other in others)


def _pivot_stages_by_run(records: DataFrame, stage_cols: StageColumns) -> DataFrame:
    """Pivot to one row per run with a struct of `stage_cols` per stage code, null if the stage has no record."""
    structs = {
        stage: when(
            col("stage") == stage,
            F.struct(*(expr.alias(name) for name, expr in exprs.items())),
        )
        for stage, exprs in stage_cols.items()
    }
    projected_df = records.select(
        "run_id", *(struct.alias(stage) for stage, struct in structs.items())
    )
    return projected_df.groupBy("run_id").agg(
        *(F.max(stage).alias(stage) for stage in stage_cols)
    )


def summarize_evidence(evidence: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map each readable record's stage-specific fields to a common typed schema, keeping `passthrough_cols`."""
    stage = col("stage")

    def get_stage_field(fields: Mapping[str, str]) -> Column:
        return _by_stage({code: _field(name) for code, name in fields.items()})

    row_count = when(stage == SOURCE_SUMMARY_STAGE, _field("entrada.arquivos_landing"))
    stage_fields = [
        name
        for fields in (_ROW_COUNT_FIELDS, _VALUE_FIELDS, _FINDING_FIELDS)
        for name in fields.values()
    ]
    return get_readable_records(
        evidence, [], ["status", "source_run", "entrada", *stage_fields]
    ).select(
        "run_id",
        "stage",
        "written_at",
        "body.status",
        "body.source_run",
        as_count(row_count.otherwise(get_stage_field(_ROW_COUNT_FIELDS))).alias(
            "row_count"
        ),
        get_stage_field(_VALUE_FIELDS).try_cast(MONEY_TYPE).alias("total_value"),
        get_stage_field(_FINDING_FIELDS)["length"].alias("finding_count"),
        *passthrough_cols,
    )


def count_records_by_stage(evidence: DataFrame) -> DataFrame:
    """Return each stage's total, corrupt, approved and failed record counts, and its latest approved run."""
    return (
        parse_evidence(evidence, ["status"])
        .groupBy("stage")
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("body")).alias("damaged_count"),
            count_if(_is_approved()).alias("approved_count"),
            count_if(_field("status") == FAILED).alias("failed_count"),
            F.max(when(_is_approved(), col("run_id"))).alias("approved_run_id"),
        )
    )


def get_latest_approvals(evidence: DataFrame) -> DataFrame:
    """Return the latest classification check that allows publishing Silver, per lake and pair of input hashes."""
    source_hash = _field("sha256_origem")
    manual_hash = _field("sha256_manual")
    row_counts_match = as_count(_field("linhas_origem")) == as_count(
        _field("linhas_manual")
    )
    can_publish = _is_approved() & row_counts_match & _field("divergencias.is_empty")
    fields = (
        "status",
        "sha256_origem",
        "sha256_manual",
        "linhas_origem",
        "linhas_manual",
        "divergencias",
    )
    return (
        get_readable_records(evidence, [CLASSIFICATION_CHECK_STAGE], fields)
        .filter(source_hash.isNotNull() & manual_hash.isNotNull())
        .groupBy(
            *get_lake_key_columns(evidence),
            source_hash.alias("source_sha256"),
            manual_hash.alias("manual_sha256"),
        )
        .agg(
            count("*").alias("check_count"),
            F.max(when(can_publish, col("run_id"))).alias("approved_run_id"),
        )
    )


def find_reusable_runs(evidence: DataFrame) -> DataFrame:
    """Return the latest run with complete evidence for each input fingerprint.

    A failed run is reusable, since the same inputs would fail again. A run that could not read the legacy table
    is not, since the error may have been transient.
    """

    def is_finished(step: Column) -> Column:
        return (step.concluido == "true") & step.status.isin(
            FINISHED_APPROVED, FINISHED_WITH_FINDINGS
        )

    summary_cols = {
        "fingerprint": _field("entrada.sha256"),
        "status": _field("status"),
        "usable": _has_all_stages(_steps()) & forall(_steps(), is_finished),
    }
    stage_cols = {stage: {"usable": lit(True)} for stage in SOURCE_STAGES}
    stage_cols |= {
        INVENTORY_STAGE: {"usable": _field("erro_leitura_anual.is_empty")},
        SOURCE_SUMMARY_STAGE: summary_cols,
    }
    runs = _pivot_stages_by_run(
        get_readable_records(
            evidence,
            [*stage_cols],
            ["status", "entrada", "etapas", "erro_leitura_anual"],
        ),
        stage_cols,
    )
    is_reusable = all_of(col(f"{stage}.usable") for stage in stage_cols)
    latest = F.max(
        when(is_reusable, F.struct("run_id", f"{SOURCE_SUMMARY_STAGE}.status"))
    )
    return (
        runs.filter(isnotnull(f"{SOURCE_SUMMARY_STAGE}.fingerprint"))
        .groupBy(f"{SOURCE_SUMMARY_STAGE}.fingerprint")
        .agg(
            count("*").alias("run_count"),
            latest.run_id.alias("reusable_run_id"),
            latest.status.alias("reusable_status"),
        )
    )


def _build_lineage_links(evidence: DataFrame) -> DataFrame:
    """Project each record onto a narrow lineage schema shared by all stages.

    `remark` is the record-level verdict. `rows` is null unless the record's row counts are present and match.
    """

    def is_acceptable(step: Column) -> Column:
        is_inventory_with_findings = (step.etapa == INVENTORY_STAGE) & (
            step.status == FINISHED_WITH_FINDINGS
        )
        return (step.status == FINISHED_APPROVED) | is_inventory_with_findings

    legacy_count = as_count(_field("linhas_anual"))
    legacy_count_differs = legacy_count.isNotNull() & ~legacy_count.eqNullSafe(
        as_count(_field("documentos_validos"))
    )
    no_other_issues = [_field(f"{name}.is_empty") for name in _INVENTORY_ISSUE_FIELDS]
    is_waived = all_of(
        [_field("status") == FAILED, legacy_count_differs, *no_other_issues]
    )
    steps_verdict = when(forall(_latest_steps(), is_acceptable), "approved").otherwise(
        "not_approved"
    )
    stage_verdicts = {
        SOURCE_SUMMARY_STAGE: when(_has_all_stages(_steps()), steps_verdict).otherwise(
            "incomplete"
        ),
        INVENTORY_STAGE: when(_is_approved(), "approved")
        .when(is_waived, "waived")
        .otherwise("inventory_failed"),
    }
    counts = {stage: _field(_ROW_COUNT_FIELDS[stage]) for stage in SOURCE_STAGES}
    counts |= {
        stage: when(counts[stage] == _field(name), counts[stage])
        for stage, name in _RECOUNT_FIELDS.items()
    }
    return get_readable_records(
        evidence, [SOURCE_SUMMARY_STAGE, *SOURCE_STAGES], _LINEAGE_FIELDS
    ).select(
        "run_id",
        "stage",
        _by_stage(stage_verdicts).alias("remark"),
        as_count(_by_stage(counts)).alias("rows"),
        _by_stage(
            {stage: _field(name) for stage, name in _INPUT_HASH_FIELDS.items()}
        ).alias("input"),
        _by_stage(
            {stage: _field(name) for stage, name in _OUTPUT_FIELDS.items()}
        ).alias("output"),
    )


def compute_lineage_verdicts(evidence: DataFrame, files: DataFrame) -> DataFrame:
    """Check that each summarised run's row counts and hashes match across stages and that its Silver file exists.

    An inventory failure is waived if its only finding is a row count mismatch with the legacy table, which is
    not an input to Silver. If the summary lists a stage more than once, the last entry is used.
    """
    lineage = (
        _build_lineage_links(evidence)
        .groupBy("run_id")
        .agg(*map(F.expr, _LINEAGE_AGGREGATES))
        .filter("summary IS NOT NULL")
    )
    stored_files = files.select("file_path", lit(True).alias("is_stored"))
    runs = join_lookup(lineage, stored_files, ["file_path"], "left", row_id="run_id")
    verdicts = runs.selectExpr("run_id", f"{_LINEAGE_VERDICT_SQL} AS verdict")
    return verdicts.withColumn("passed", col("verdict").isin("approved", "waived"))


def in_recorded_folders(evidence: DataFrame) -> Column:
    """Build a `file_path` predicate that matches every file referenced by Silver or Gold evidence.

    Those files are in only a few folders, so an audit can skip the rest of the lake.
    """
    prefix = substring_index(_field("parquet"), "/", 2).alias("prefix")
    prefixes_df = (
        get_readable_records(evidence, [SILVER_STAGE, GOLD_STAGE], ["parquet"])
        .select(prefix)
        .dropna()
        .distinct()
    )
    prefixes = [row.prefix for row in prefixes_df.take(_MAX_PREFIXES + 1)]
    return starts_with_any(prefixes) if len(prefixes) <= _MAX_PREFIXES else lit(True)


def _audit_columns_by_stage() -> StageColumns:
    """Return the column expressions that the audit extracts from each stage's record."""

    def build_layer_columns(
        count_field: str, value_field: str, is_consistent: Column
    ) -> dict[str, Column]:
        return {
            "approved": _is_approved(),
            "sound": _is_approved() & is_consistent,
            "rows": as_count(_field(count_field)),
            "value": _field(value_field),
            "path": _field("parquet"),
            "sha256": _field("sha256_parquet"),
        }

    row_counts = [as_count(_field(name)) for name in _WAREHOUSE_COUNT_FIELDS]
    sums = [_field(name) for name in ("soma_silver_brl", "soma_sql_brl")]
    has_no_issues = _field("divergencias.is_empty") & _field("erro.is_empty")
    has_unique_ids = as_count(_field("linhas")) == as_count(_field("os_distintas"))
    return {
        SOURCE_SUMMARY_STAGE: {"present": lit(True)},
        SILVER_STAGE: build_layer_columns("linhas", "custo_total_brl", has_unique_ids),
        GOLD_STAGE: build_layer_columns(
            "os_registradas",
            "valor_registrado_brl",
            _field("source_run") == col("run_id"),
        ),
        WAREHOUSE_CHECK_STAGE: {
            # `_pivot_stages_by_run` keeps the max struct, so this field must come first to select the latest record.
            "latest": col("own_run_id"),
            "sound": has_no_issues & _all_equal(*row_counts) & _all_equal(*sums),
            "rows": row_counts[0],
        },
    }


def audit_runs(
    evidence: DataFrame,
    lake: DataFrame,
    replica: DataFrame,
    include_unsummarised: bool = False,
) -> DataFrame:
    """Evaluate the `AUDIT_CHECKS` for every summarised run and report whether it `passed` them all.

    `lake` and `replica` are manifests with hashes recomputed from the stored bytes. A warehouse check has its
    own run id; the audit uses the latest approved check that references the audited run as its source.

    With `include_unsummarised`, runs that published Silver or Gold without a summary are audited too. Their
    intended final stage is unknown, so Gold and the warehouse check are optional for them.
    """
    is_warehouse_check = col("stage") == WAREHOUSE_CHECK_STAGE
    records = (
        get_readable_records(
            evidence,
            [SOURCE_SUMMARY_STAGE, SILVER_STAGE, GOLD_STAGE, WAREHOUSE_CHECK_STAGE],
            _AUDIT_FIELDS,
        )
        .filter(~is_warehouse_check | _is_approved())
        .withColumnRenamed("run_id", "own_run_id")
        .withColumn(
            "run_id",
            when(is_warehouse_check, _field("source_run")).otherwise(col("own_run_id")),
        )
    )
    has_published = [
        col(f"{stage}.approved")
        for stage in (SILVER_STAGE, GOLD_STAGE)
        if include_unsummarised
    ]
    runs = materialize_if_large(
        _pivot_stages_by_run(records, _audit_columns_by_stage()).filter(
            any_of([isnotnull(SOURCE_SUMMARY_STAGE), *has_published])
        )
    )

    replica_hashes = replica.select("file_path", col("sha256").alias("replica_sha256"))
    stored_files = materialize(lake.join(replica_hashes, "file_path", "left"))
    for stage in (SILVER_STAGE, GOLD_STAGE):
        hashes = stored_files.select(
            "file_path", F.struct("sha256", "replica_sha256").alias(f"{stage}_file")
        )
        runs_with_path = runs.withColumn("file_path", col(f"{stage}.path"))
        runs = join_lookup(
            runs_with_path, hashes, ["file_path"], "left", row_id="run_id"
        )

    def hash_matches(stage: str, hash_field: str) -> Column:
        return col(f"{stage}.sha256") == col(f"{stage}_file.{hash_field}")

    def check_if_required(stage: str, *conditions: Column) -> Column:
        return (isnull(SOURCE_SUMMARY_STAGE) & isnull(stage)) | all_of(conditions)

    silver, gold, warehouse = map(
        col, (SILVER_STAGE, GOLD_STAGE, WAREHOUSE_CHECK_STAGE)
    )
    totals_match = (gold.rows == silver.rows) & (gold.value == silver.value)
    checks = {
        "silver_ok": [silver.sound, hash_matches(SILVER_STAGE, "sha256")],
        "gold_ok": [
            check_if_required(
                GOLD_STAGE, gold.sound, hash_matches(GOLD_STAGE, "sha256"), totals_match
            )
        ],
        "replica_ok": [
            check_if_required(
                stage,
                hash_matches(stage, "sha256"),
                hash_matches(stage, "replica_sha256"),
            )
            for stage in (SILVER_STAGE, GOLD_STAGE)
        ],
        "warehouse_ok": [
            check_if_required(
                WAREHOUSE_CHECK_STAGE, warehouse.sound, warehouse.rows == silver.rows
            )
        ],
    }
    audits = runs.select(
        "run_id", *(all_of(checks[name]).alias(name) for name in AUDIT_CHECKS)
    )
    return audits.withColumn("passed", all_of(map(col, AUDIT_CHECKS)))


def summarize_run_health(
    lineage: DataFrame, audits: DataFrame, reusable_runs: DataFrame
) -> DataFrame:
    """Join the lineage verdicts, audit results and reusable runs. A `healthy` run passes both lineage and audit."""
    reusable_flags = reusable_runs.select(
        col("reusable_run_id").alias("run_id"), lit(True).alias("reusable")
    ).dropna()
    lineage_verdicts = lineage.toDF("run_id", "lineage", "is_unbroken")
    runs = (
        lineage_verdicts.join(audits, "run_id")
        .join(reusable_flags, "run_id", "left")
        .fillna({"reusable": False})
    )
    is_healthy = (col("is_unbroken") & col("passed")).alias("healthy")
    return runs.select("run_id", "lineage", *AUDIT_CHECKS, "reusable", is_healthy)


def get_stage_outcomes(evidence: DataFrame) -> DataFrame:
    """Extract the outcome of each source-stage record from a batch or streaming DataFrame.

    The column named by each stage code indicates whether that stage failed, and is null unless the record reports it.
    """
    stage = col("stage")
    has_valid_outcome = (_field("etapa") == stage) & is_one_of(
        _field("status"), (APPROVED, FAILED)
    )
    has_failed = when(has_valid_outcome, _field("status") == FAILED)
    records = parse_evidence(
        evidence.filter(stage.isin(*SOURCE_STAGES)), ["etapa", "status"]
    )
    return records.withColumn("failed", has_failed).select(
        "run_id",
        *(col("written_at").alias(name) for name in ("first_at", "last_at")),
        *(when(stage == code, col("failed")).alias(code) for code in SOURCE_STAGES),
    )


def merged_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate `get_stage_outcomes` rows to one row per run. The result can be merged again with later outcomes."""
    return outcomes.groupBy("run_id").agg(
        F.min("first_at").alias("first_at"),
        *(F.max(name).alias(name) for name in ("last_at", *SOURCE_STAGES)),
    )


def run_states(runs: DataFrame) -> DataFrame:
    """Derive each run's state and progress through the five source stages from its `merged_outcomes`."""
    outcomes = array_compact(array(*SOURCE_STAGES))
    progress = {
        "documented_stages": size(outcomes),
        "failed_stages": size(array_remove(outcomes, False)),
        "next_stage": first_failed_rule({code: isnull(code) for code in SOURCE_STAGES}),
    }
    state = first_failed_rule(
        {"incomplete": isnotnull("next_stage"), "failed": col("failed_stages") > 0},
        otherwise="approved",
    )
    return (
        runs.withColumns(progress).withColumn("run_state", state).drop(*SOURCE_STAGES)
    )
