"""Load, refresh and reconcile the star schema.

Loads and refreshes follow write-audit-publish: write a new version, read it back to validate it, then publish it.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_distinct, greatest, lit

from millwright import model
from millwright.errors import require
from millwright.functions.digests import rows_fingerprint
from millwright.functions.money import conditional_totals, sum_or_zero
from millwright.functions.rules import count_by_value
from millwright.operators import star_sync
from millwright.operators.frames import (
    create_literal_df,
    repartition_if_small,
    union_by_name,
)
from millwright.operators.joins import materialize_if_large
from millwright.operators.silver import broken_constraints, is_loadable
from millwright.operators.star import (
    DIGEST_COLUMNS,
    build_fact,
    profile_fact_keys,
    split_into_dimensions,
    get_distinct_members,
    get_hot_member_hashes,
    needs_shuffle,
    assign_surrogate_keys,
    compute_star_digests,
    with_digest,
)
from millwright.plans.census import take_census
from millwright.plans.source_stages import rule_counts
from millwright.session import run_in_parallel
from millwright.sources.scratch import materialize, write_scratch
from millwright.sources.snapshots import require_columns
from millwright.sources.warehouse import Star, Version, Warehouse
from millwright.sources.workspace import Stage, StageResult, Workspace


def load_warehouse(
    workspace: Workspace,
    warehouse: Warehouse,
    silver: DataFrame,
    run_id: str | None = None,
) -> StageResult:
    """Atomically load Silver into an empty warehouse and return the stored fact table.

    Orders that violate a constraint are written to the stage's quarantine instead.
    """
    stage = workspace.begin(model.LOAD, run_id)
    with workspace.recording_failure(model.LOAD, source_run=stage.run_id):
        require_columns(silver, model.SILVER_TYPES, "Silver")
        draft = _create_initial_draft(warehouse)
        loadable = is_loadable()
        orders = silver.filter(loadable)

        def write_star() -> tuple[Version, list[int]]:
            keyed_members = assign_surrogate_keys(get_distinct_members(orders))
            with_members = draft.write_members(split_into_dimensions(keyed_members))
            members = with_members.members()
            hot_hashes = (
                get_hot_member_hashes(keyed_members) if needs_shuffle(members) else []
            )
            fact = repartition_if_small(
                build_fact(orders, members, hot_hashes),
                model.MONTH_DIMENSION.key,
                like=silver,
            )
            return with_members.write_fact(fact), hot_hashes

        write_quarantine = partial(_quarantine_invalid_orders, stage, silver, loadable)
        (version, hot_hashes), (quarantined_count, expected) = run_in_parallel(
            workspace.spark, write_star, write_quarantine
        )
        loaded_star = replace(version.star(), hot_hashes=hot_hashes)
        metrics = _validate_star(stage, loaded_star, expected)
        warehouse.publish(version)
    return stage.finish(
        loaded_star.fact,
        True,
        **metrics,
        quarentena=quarantined_count,
        versao=version.number,
    )


def import_star(warehouse: Warehouse, star: Star) -> None:
    """Copy an external star schema into an empty warehouse as is, without validating it."""
    draft = _create_initial_draft(warehouse)
    writes = partial(draft.write_fact, star.fact), partial(
        draft.write_members, star.members
    )
    with_fact, with_members = run_in_parallel(warehouse.spark, *writes)
    warehouse.publish(replace(with_fact, segments=with_members.segments))


def refresh_warehouse(
    workspace: Workspace,
    warehouse: Warehouse,
    silver: DataFrame,
    run_id: str | None = None,
    *,
    copy_of: Star | None = None,
) -> StageResult:
    """Merge loadable Silver orders into the warehouse, preserving all surrogate keys that are not duplicated.

    Only month partitions with changes are rewritten. New members are appended to each dimension, which is rewritten
    only if it has duplicate keys to remove. With `copy_of`, the merge starts from that external star schema, without
    modifying it, and writes the result to an empty warehouse.

    Returns one row per source or target order with its `action`, its old value and its new value as read back.
    """
    stage = workspace.begin(model.REFRESH_STAGE, run_id)
    with workspace.recording_failure(model.REFRESH_STAGE, source_run=stage.run_id):
        require_columns(silver, model.SILVER_TYPES, "Silver")
        current = warehouse.ensure()
        loadable = is_loadable()
        draft = (
            _create_initial_draft(warehouse)
            if copy_of
            else warehouse.successor(current)
        )
        target, _ = profile_fact_keys(copy_of or current.star())
        (version, changes), (quarantined_count, expected) = run_in_parallel(
            workspace.spark,
            lambda: _merge(
                target, silver.filter(loadable), draft, is_copy=copy_of is not None
            ),
            lambda: _quarantine_invalid_orders(stage, silver, loadable),
        )
        merged_star = version.star()
        new_values = merged_star.fact.select(
            "order_id", col("total_value").alias("new_value")
        )
        action_counts = count_by_value(col("action"), star_sync.ACTIONS)
        metrics, report = run_in_parallel(
            workspace.spark,
            lambda: _validate_star(stage, profile_fact_keys(merged_star)[0], expected),
            lambda: stage.save(
                "actions",
                changes.join(new_values, "order_id", "left"),
                acoes=action_counts,
            ),
        )
        warehouse.publish(version)
    return stage.finish(
        report.rows,
        True,
        **metrics,
        **report.figures,
        quarentena=quarantined_count,
        versao=version.number,
    )


def reconcile_warehouse(
    workspace: Workspace,
    star: Star,
    silver: DataFrame,
    run_id: str | None = None,
    *,
    source_run: str | None = None,
) -> StageResult:
    """SQL01: reconcile a stored star schema with Silver by key, field and total. Approve if there are no findings.

    `source_run` identifies the Silver run so its final audit can find this check. The fact table is scanned three
    times: for keys, for digests, and for rows with mismatched digests. A bucketed fact table is first compared with
    Silver bucket by bucket, so only mismatch candidates are shuffled by id.
    """
    stage = workspace.begin(model.WAREHOUSE_CHECK_STAGE, run_id)
    with workspace.recording_failure(
        model.WAREHOUSE_CHECK_STAGE, source_run=source_run
    ) as metrics:
        duplicate_count = sum_or_zero(greatest(col("right_rows") - 1, lit(0)))
        star, fact_count = profile_fact_keys(star)
        view_digests = (
            star_sync.compute_view_digests(star)
            if star.buckets
            else materialize(star_sync.compute_view_digests(star))
        )

        def get_mismatched_ids() -> DataFrame:
            if not star.buckets:
                return star_sync.find_mismatched_ids(silver, view_digests)
            candidate_orders, candidate_star = star_sync.get_mismatch_candidates(
                silver, star
            )
            return star_sync.find_mismatched_ids(
                candidate_orders, star_sync.compute_view_digests(candidate_star)
            )

        mismatches, totals = run_in_parallel(
            workspace.spark,
            lambda: write_scratch(get_mismatched_ids(), copies=duplicate_count),
            lambda: star_sync.compute_control_totals(silver, view_digests).first(),
        )
        distinct_id_count = totals.view_rows - mismatches.figures["copies"]
        metrics.update(
            linhas_silver=totals.silver_rows,
            linhas_fato=fact_count,
            linhas_join=totals.view_rows,
            os_distintas_sql=distinct_id_count,
            soma_silver_brl=totals.silver_value,
            soma_sql_brl=totals.view_value,
        )
        table_findings = [
            {"rule": "count_differs", "field": field} for field in totals.uneven_fields
        ]
        if not fact_count == totals.view_rows == distinct_id_count:
            table_findings.append({"rule": "join_count"})
        if totals.silver_value != totals.view_value:
            table_findings.append({"rule": "sum_differs"})
        findings = union_by_name(
            star_sync.reconcile_orders(silver, star, mismatches.rows),
            create_literal_df(
                workspace.spark, table_findings, "rule string, field string"
            ),
        )
        saved = stage.save(
            "findings",
            findings,
            rules=count_by_value(col("rule"), star_sync.WAREHOUSE_RULES),
        )
    return stage.finish(
        saved.rows,
        not saved.count,
        **metrics,
        divergencias=rule_counts(saved.figures["rules"]),
    )


def _create_initial_draft(warehouse: Warehouse) -> Version:
    current = warehouse.ensure()
    star = current.star()
    tables = [
        table.select(lit(1).alias("row"))
        for table in (star.fact, *star.members.values())
    ]
    require(
        union_by_name(*tables).isEmpty(),
        f"the warehouse at {warehouse.root} already has rows",
    )
    return warehouse.successor(current)


def _quarantine_invalid_orders(
    stage: Stage, silver: DataFrame, loadable: Column
) -> tuple[int, dict]:
    """Quarantine orders that violate a constraint. Return their count and the valid orders' totals and fingerprint."""
    observation = Observation()
    is_valid = col("passes")
    metrics = [
        *conditional_totals("loadable", is_valid),
        rows_fingerprint(DIGEST_COLUMNS, is_valid).alias("sha256"),
    ]
    invalid_orders = (
        with_digest(silver)
        .withColumn("passes", loadable)
        .observe(observation, *metrics)
        .filter(~is_valid)
    )
    saved = stage.save(
        "quarantine",
        invalid_orders.select(
            *silver.columns, broken_constraints().alias("broken_constraints")
        ),
    )
    return saved.count, observation.get


def _merge(
    target: Star, source: DataFrame, draft: Version, is_copy: bool
) -> tuple[Version, DataFrame]:
    """Write `target`, updated to match `source`, to `draft`. Return the written version and the changes."""
    valid_members = star_sync.get_members_with_unique_keys(target)
    changes, max_keys, dims_to_rewrite = run_in_parallel(
        source.sparkSession,
        lambda: materialize(
            star_sync.detect_fact_changes(
                replace(target, members=valid_members), source
            )
        ),
        lambda: star_sync.get_max_keys(target),
        lambda: (
            valid_members.keys()
            if is_copy
            else star_sync.find_dimensions_with_duplicate_keys(target)
        ),
    )
    changed_ids = materialize_if_large(star_sync.get_changed_ids(changes))
    incoming = materialize(source.join(changed_ids, "order_id", "left_semi"))
    new_members = dict(star_sync.build_new_members(valid_members, incoming, max_keys))
    full_dims = {
        name: (
            union_by_name(valid_members[name], new_members.pop(name))
            if name in new_members
            else valid_members[name]
        )
        for name in dims_to_rewrite
    }
    draft = draft.write_members(full_dims, new_members)
    incoming_fact = materialize(
        star_sync.build_incoming_fact(incoming, draft.members())
    )
    months = (
        None
        if is_copy
        else star_sync.get_affected_months(target.fact, changed_ids, incoming_fact)
    )
    merged = star_sync.merge_fact_months(
        target.fact, changed_ids, incoming_fact, months
    )
    merge_inputs = union_by_name(target.fact, incoming_fact)
    return (
        draft.write_fact(
            repartition_if_small(merged, model.MONTH_DIMENSION.key, like=merge_inputs),
            months,
        ),
        changes,
    )


def _validate_star(stage: Stage, star: Star, expected: dict) -> dict:
    """Raise unless the star schema has valid keys and reproduces the expected orders. Return the evidence fields."""
    census, (fact_count, distinct_id_count), invalid_dims = run_in_parallel(
        star.fact.sparkSession,
        lambda: take_census(
            stage, compute_star_digests(star, "sector", "month_name"), DIGEST_COLUMNS
        ),
        star.fact.agg(count("*"), count_distinct("order_id")).first,
        lambda: star_sync.find_dimensions_with_duplicate_keys(star),
    )
    # Unique dimension keys rule out join fan-out, so an unchanged row count also means no rows were dropped.
    require(
        not invalid_dims and census.totals.order_count == fact_count,
        "a dimension would lose or multiply fact rows",
    )
    # Matching rows imply matching counts per month and sector.
    expected_summary = (
        expected["loadable_count"],
        expected["loadable_value"],
        expected["sha256"],
    )
    require(
        (*census.totals, census.sha256) == expected_summary,
        "the written star does not give back the orders",
    )
    require(distinct_id_count == fact_count, "the order ids are not unique")
    return {
        "linhas_fato": fact_count,
        "os_distintas_sql": distinct_id_count,
        "soma_sql_brl": census.totals.total_value,
        **census.counts,
    }
