"""Jobs that write reports for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright import model
from millwright.operators import forms, labels
from millwright.session import run_in_parallel
from millwright.sources.workspace import StageResult, Workspace


def quarantine_forms(
    workspace: Workspace, files: DataFrame, run_id: str | None = None
) -> StageResult:
    """Write the forms that fail extraction, each with its first error. The stage is approved if there are none."""
    stage = workspace.begin(model.QUARANTINE_STAGE, run_id)
    rejected = stage.save("quarantine", forms.rejected_forms(forms.read_forms(files)))
    return stage.finish(
        rejected.rows, not rejected.count, falhas_extracao=rejected.count
    )


def profile_labels(
    workspace: Workspace, orders: DataFrame, run_id: str | None = None
) -> StageResult:
    """Write each label's value profile and underlying orders. The stage is approved if the total order counts match."""
    stage = workspace.begin(model.LABEL_REPORT_STAGE, run_id)
    profiles, label_orders = run_in_parallel(
        workspace.spark,
        lambda: stage.save(
            "profiles", labels.label_value_profile(orders), orders=F.sum("order_count")
        ),
        lambda: stage.save("label_orders", labels.list_orders_by_label(orders)),
    )
    counts_match = label_orders.count == (profiles.figures["orders"] or 0)
    return stage.finish(
        profiles.rows, counts_match, grupos=profiles.count, linhas=label_orders.count
    )
