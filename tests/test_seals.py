"""Files are hashed and compared range by range. All files, the damaged ones too, are made up for the test."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from millwright.cli import main
from millwright.errors import Refused
from millwright.operators.manifests import find_drifted_ranges
from millwright.plans.seals import write_checksum_manifest, verify_folder
from millwright.sources.contents import BLOCK_BYTES
from millwright.sources.folders import read_folder_tree
from millwright.sources.ranges import build_range_manifest
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.plant import write_tree
from tests.support.tables import file_row, sha256, tree_state


def expected_range_hashes(files, range_bytes):
    return [
        (
            row["file_path"],
            start,
            start + len(chunk := row["file_bytes"][start : start + range_bytes]),
            sha256(chunk),
        )
        for row in files
        for start in range(0, len(row["file_bytes"]) or 1, range_bytes)
    ]


def make_file_rows(**contents):
    return [file_row(path, content) for path, content in contents.items()]


def test_range_hashes_match_slices_for_inline_bytes_and_file_references(
    spark, tables, tmp_path
):
    files = [
        file_row(f"a/{size}", random.Random(size).randbytes(size))
        for size in (0, 1, 7, 8, 9, 16, 100)
    ]
    write_tree(tmp_path / "tree", files)
    assert_rows(
        build_range_manifest(read_folder_tree(spark, str(tmp_path / "tree"), ""), 8),
        expected_range_hashes(files, 8),
    )
    inline_manifest_df = build_range_manifest(
        tables("lake_files", [*files, file_row("lost", None)]), 8
    )
    assert_rows(
        inline_manifest_df, [*expected_range_hashes(files, 8), ("lost", 0, None, None)]
    )
    assert "Exchange" not in get_physical_plan(
        inline_manifest_df
    ) and "Python" not in get_physical_plan(inline_manifest_df)


def test_large_file_is_hashed_in_parallel_and_hashes_are_null_after_append(
    large_scale_spark, tmp_path
):
    range_bytes = BLOCK_BYTES + 3
    files = make_file_rows(large=random.Random(1).randbytes(6 * range_bytes - 1))
    write_tree(tmp_path, files)
    listing_df = read_folder_tree(large_scale_spark, str(tmp_path), "")
    ranges = (
        build_range_manifest(listing_df, range_bytes)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_rows([row[:-1] for row in ranges], expected_range_hashes(files, range_bytes))
    assert sorted(row.task for row in ranges) == [0, 0, 1, 1, 2, 2]
    with (tmp_path / "large").open("ab") as stream:
        stream.write(b"more")
    assert_rows(
        build_range_manifest(listing_df, range_bytes).select("sha256"), [(None,)] * 6
    )


def test_drifted_ranges_have_expected_types_and_offsets(tables):
    content = b"aabbccddee"
    names = (
        "same",
        "edited",
        "cut",
        "cut_at_a_bound",
        "emptied",
        "grown",
        "absent",
        "spoilt",
    )
    lake = make_file_rows(
        **dict.fromkeys(names, content), lost=None, both_lost=None, empty=b""
    )
    replica = make_file_rows(
        same=content,
        edited=b"aXXbccddeX",
        cut=content[:3],
        cut_at_a_bound=content[:4],
        emptied=b"",
    )
    replica += make_file_rows(
        grown=content + b"fff", spoilt=None, lost=content, both_lost=None, extra=b"xxx"
    )
    drift_df = find_drifted_ranges(
        *(
            build_range_manifest(tables("lake_files", files), 2)
            for files in (lake, replica)
        )
    )
    ranges_by_drift = {
        "different_bytes": [
            ("edited", 0, 4),
            ("edited", 8, 10),
            ("cut", 2, 4),
            ("emptied", 0, 2),
        ],
        "missing_in_replica": [
            ("cut", 4, 10),
            ("cut_at_a_bound", 4, 10),
            ("emptied", 2, 10),
            ("absent", 0, 10),
        ],
        "only_in_replica": [("grown", 10, 13), ("extra", 0, 3)],
        "unreadable_in_replica": [("spoilt", 0, 10)],
        "unreadable_in_lake": [("lost", 0, 10), ("both_lost", 0, 0)],
    }
    expected_rows = [
        (path, drift, *bounds)
        for drift, ranges in ranges_by_drift.items()
        for path, *bounds in ranges
    ]
    assert_rows(drift_df, [*expected_rows, ("empty", "missing_in_replica", 0, 0)])


def test_replica_is_verified_against_manifest_without_source(workspace, tmp_path):
    source_dir = tmp_path / "source"
    replica_dir = tmp_path / "copy"
    write_tree(
        source_dir,
        [*make_file_rows(scan=b"0123456789", empty=b""), file_row("~$lock", b"x")],
    )
    manifest_result = write_checksum_manifest(workspace, str(source_dir), range_bytes=4)
    assert manifest_result.approved and (
        manifest_result.record["arquivos_previstos"],
        manifest_result.record["bytes"],
    ) == (2, 10)
    write_tree(source_dir, make_file_rows(scan=b"overwritten"))

    write_tree(replica_dir, make_file_rows(scan=b"0123456789", empty=b"", note=b"new"))
    valid_result = verify_folder(workspace, str(replica_dir), manifest_result.run_id)
    assert valid_result.approved and valid_result.record["contagem"] == {
        "only_in_replica": 1
    }

    write_tree(replica_dir, make_file_rows(scan=b"01234X6789"))
    state_before = tree_state(replica_dir)
    corrupt_result = verify_folder(workspace, str(replica_dir), manifest_result.run_id)
    assert_rows(
        corrupt_result.rows,
        [("scan", "different_bytes", 4, 8), ("note", "only_in_replica", 0, 3)],
    )
    assert (
        not corrupt_result.approved
        and corrupt_result.record["problemas"] == 1
        and tree_state(replica_dir) == state_before
    )


def test_verification_requires_approved_unmodified_manifest(
    workspace, tmp_path, capsys
):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    with pytest.raises(Refused, match="no approved seal"):
        verify_folder(
            workspace,
            str(source_dir),
            write_checksum_manifest(workspace, str(source_dir)).run_id,
        )
    with pytest.raises(Refused, match="must lie outside"):
        write_checksum_manifest(workspace, str(tmp_path))

    write_tree(source_dir, make_file_rows(scan=b"1"))
    path_args = ["--workspace", workspace.root, "--data", str(source_dir)]
    assert main(["seal-folder", *path_args]) == 0
    manifest_record = json.loads(capsys.readouterr().out)
    assert main(["verify-folder", *path_args, "--run", manifest_record["run_id"]]) == 0
    table_dir = Path(workspace.path(manifest_record["tabelas"]["ranges"]))
    pq.write_table(pq.read_table(table_dir), table_dir / "added.parquet")
    assert main(["verify-folder", *path_args, "--run", manifest_record["run_id"]]) == 2
    assert "has changed" in capsys.readouterr().err
