"""Tests for directory trees, manifests, fingerprints and mirroring. All files are synthetic."""

from collections import defaultdict

import pytest

from millwright.errors import Refused
from millwright.model import SILVER_LAYER
from millwright.queries import catalog
from millwright.sources.folders import read_folder_tree
from tests.support.compare import assert_rows
from tests.support.plant import form_files, write_tree
from tests.support.tables import (
    file_row,
    landing_file,
    record,
    sha256,
    read_stored_rows,
    tree_state,
    write_table,
)


def test_directory_tree_results_match_file_table_results(spark, tmp_path):
    names = ["_a.xlsx", ".b.xlsx", "_deep/er/c d%20[1]*.XLSM", "~$e.xlsx"]
    files = [
        *form_files(),
        *(landing_file(name, b"x") for name in names),
        landing_file("empty.xlsx", b""),
    ]
    files += [file_row("quality/log.gz", b"not compressed"), file_row("top.txt", b"")]
    files += [
        file_row(f"quality/{outer}/{inner}/f", b"x")
        for outer in range(3)
        for inner in range(40)
    ]
    write_tree(tmp_path / "pasta de março", files)
    write_table(tmp_path / "table", "lake_files", files)
    files_before = tree_state(tmp_path / "pasta de março")
    for query in ("scan_landing_files", "file_manifest"):
        assert_rows(
            *(
                catalog()[query](spark, f"file:{tmp_path / root}")
                for root in ("pasta de março", "table")
            )
        )
    assert tree_state(tmp_path / "pasta de março") == files_before
    with pytest.raises(Refused, match="there is no folder"):
        read_folder_tree(spark, str(tmp_path / "pasta de março"), "absent")


def test_fingerprints_match_if_and_only_if_file_sets_match(dataset):
    spark, data_dir = dataset
    file_sets = defaultdict(set)
    for store in ("lake", "replica"):
        for row in read_stored_rows(data_dir, f"{store}_files"):
            *folders, name = row["file_path"].split("/")
            for folder in (
                () if name.startswith("~$") else ("/".join(folders[:3]), None)
            ):
                file_sets[store, folder].add((row["file_path"], row["file_bytes"]))
    rows = catalog()["dataset_fingerprint"](spark, data_dir).collect()
    sizes = [
        (*key, len(files), sum(len(content or b"") for _, content in files))
        for key, files in file_sets.items()
    ]
    assert_rows([row[:4] for row in rows], sizes)
    pairs = {
        (row.fingerprint, frozenset(file_sets[row.store, row.folder])) for row in rows
    }
    assert (
        len(rows) > len(pairs) == len(dict(pairs)) == len({files for _, files in pairs})
    )
