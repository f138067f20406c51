"""Order histories, Silver's gate and mirror audits over archived lakes. Every file here is made up."""

import io
import json
from collections import Counter, defaultdict
from contextlib import suppress
from itertools import groupby

import pyarrow.parquet as pq

from millwright.model import SILVER_LAYER
from millwright.operators.manifests import build_file_manifest
from millwright.queries import catalog
from tests.support.compare import assert_rows
from tests.support.tables import code, file_row, order, record, sha256, read_stored_rows


def admitted_runs(data_dir):
    """For each archive and admitted run, the multiset of each order's rows."""
    bodies, runs = {}, defaultdict(dict)
    for row in read_stored_rows(data_dir, "archive_evidence"):
        with suppress(ValueError, TypeError):
            bodies[row["archive_id"], row["run_id"], row["stage"]] = {
                **json.loads(row["body_json"])
            }
    for row in read_stored_rows(data_dir, "archive_files"):
        run_id = (row["file_path"].split("/") * 3)[2]
        seal = {
            "parquet": SILVER_LAYER.location(run_id),
            "sha256_parquet": sha256(row["file_bytes"] or b""),
        }
        body = bodies.get((row["archive_id"], run_id, "AB04"), {})
        is_approved = (
            seal | {"status": "APROVADO", "run_id": run_id}
        ).items() <= body.items()
        if row["file_path"] == seal["parquet"] and is_approved:
            with suppress(ValueError, OSError):
                table = pq.read_table(io.BytesIO(row["file_bytes"]))
                if table.column_names == list(SILVER_LAYER.stored_types):
                    states = runs[row["archive_id"]][run_id] = defaultdict(Counter)
                    for values in (
                        tuple(stored.values()) for stored in table.to_pylist()
                    ):
                        states[values[0]][values] += 1
    return runs


def test_the_history_equals_walking_through_the_runs(dataset):
    session, data_dir = dataset
    expected = []
    for archive_id, runs in admitted_runs(data_dir).items():
        for order_id in {
            order_id for states in runs.values() for order_id in states
        } - {None}:
            timeline = [(runs[run_id].get(order_id), run_id) for run_id in sorted(runs)]
            stretches = [
                (state, [pair[1] for pair in same])
                for state, same in groupby(timeline, lambda pair: pair[0])
            ]
            padded = [(None, []), *stretches, (True, [None])]
            version = 0
            for (before, _), (state, run_ids), (after, later) in zip(
                padded, padded[1:], padded[2:], strict=False
            ):
                if state:
                    version += 1
                    change = (
                        "added"
                        if version == 1
                        else "corrected" if before else "restored"
                    )
                    value = sum(values[-1] for values in state.elements())
                    stretch = (run_ids[0], later[0], len(run_ids))
                    expected.append(
                        (
                            archive_id,
                            order_id,
                            version,
                            *stretch,
                            change,
                            not after,
                            value,
                        )
                    )
    assert {row[6] for row in expected} == {"added", "corrected", "restored"}
    assert_rows(catalog()["silver_order_history"](session, data_dir), expected)
