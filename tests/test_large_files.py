"""Directories and files of any size are listed, hashed and mirrored in bounded memory. All files are synthetic."""

import hashlib
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id
from millwright.operators.landing import scan_landing
from millwright.operators.manifests import build_file_manifest
from millwright.sources import contents, folders
from millwright.sources.tables import read_lake
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.memory import measure_rows_and_peak_memory
from tests.support.plant import write_tree
from tests.support.stops import InjectedError
from tests.support.tables import file_row, landing_file, sha256, tree_state


def write_sparse_file(path, size):
    """Write a sparse file with marker bytes at both ends and return its SHA-256 digest."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w+b") as stream:
        stream.write(b"first")
        stream.seek(size - 4)
        stream.write(b"last")
        stream.seek(0)
        return hashlib.file_digest(stream, "sha256").hexdigest()


def make_reference_batch(root, *paths):
    references = pa.array(
        [(root.as_uri(), path, None) for path in paths], folders.REFERENCE_TYPE
    )
    return pa.record_batch({"file_path": paths, "file_ref": references})


def test_flat_directory_listing_uses_bounded_memory(tmp_path):
    peaks = []
    for start, end in ((0, 5000), (5000, 25_000)):
        for i in range(start, end):
            (tmp_path / f"OSMMQEQ{i:05d}F2.xlsx").touch()
        row_count, peak = measure_rows_and_peak_memory(
            folders._list(
                tmp_path.as_uri(), iter([pa.record_batch({"file_path": [""]})])
            )
        )
        peaks.append(peak)
        assert row_count == end
    assert peaks[1] < 1.2 * peaks[0]


def test_flat_directory_lookups_are_distributed_across_partitions(
    large_scale_spark, tmp_path
):
    files = [file_row(f"flat/{i}", b"x" * (i % 7)) for i in range(2500)]
    write_tree(tmp_path, files)
    files_df = folders.read_folder_tree(large_scale_spark, str(tmp_path), "flat")
    expected_sizes = [(row["file_path"], len(row["file_bytes"])) for row in files]
    assert_rows(files_df.select("file_path", "file_ref.size_bytes"), expected_sizes)
    counts = (
        folders.look_up_files(str(tmp_path), files_df.coalesce(1))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert len(counts) == 3 and max(row["count"] for row in counts) < 900


def test_listing_with_file_metadata_needs_no_extra_lookups(tmp_path):
    write_tree(tmp_path, [file_row("top/a/one", b"1"), file_row("top/two", b"22")])
    non_local_fs = fs.SubTreeFileSystem(
        "top", folders.open_subtree_filesystem(tmp_path.as_uri())
    )
    sizes = {
        entry["file_path"]: entry["size_bytes"]
        for entry in folders._walk(non_local_fs, "")
    }
    assert sizes == {"a/one": 1, "two": 2}


def test_listing_tolerates_symlink_cycles_and_non_utf8_names(spark, tmp_path):
    latin1_paths = [
        os.fsdecode(name.encode("latin-1")) for name in ("MARÇO/form", "peça")
    ]
    write_tree(tmp_path, [file_row(path, b"1") for path in ("a/pão", *latin1_paths)])
    for name, target in {
        "a/up": "..",
        "a/here": ".",
        "itself": "itself",
        "broken": "no",
        "link": "a/pão",
    }.items():
        (tmp_path / name).symlink_to(target)
    readable_files = [(path, 1, sha256(b"1")) for path in ("a/pão", "link")]
    manifest_df = build_file_manifest(
        folders.read_folder_tree(spark, str(tmp_path), "")
    )
    assert_rows(
        manifest_df,
        [*readable_files, (r"MAR\xc7O", None, None), (r"pe\xe7a", None, None)],
    )


def test_directory_deleted_during_listing_yields_no_files(tmp_path):
    local_fs = folders.open_subtree_filesystem(tmp_path.as_uri())
    for filesystem in (local_fs, fs.SubTreeFileSystem("top", local_fs)):
        assert not list(folders._walk(filesystem, "removed"))


def test_read_lake_uses_stored_listing_instead_of_listing_directories(
    spark, tmp_path, monkeypatch
):
    write_tree(
        tmp_path,
        [
            file_row(path, b"1")
            for path in ("top/a/one", "top/a/sub/unlisted", "top/b/two", "outside")
        ],
    )
    paths = ["a/one", "a/one", "a/removed", "a/sub", "a/../../outside", "b/two", None]
    pq.write_table(
        pa.table({"file_path": paths}), tmp_path / "top/lake_listing.parquet"
    )
    monkeypatch.delattr(folders, "_list")
    assert_rows(
        build_file_manifest(read_lake(spark, str(tmp_path / "top"), "a")),
        [("a/one", 1, sha256(b"1"))],
    )


def test_path_filter_is_pushed_down_before_files_are_opened(spark, tmp_path):
    write_tree(tmp_path, [file_row("wanted", b"1"), file_row("other", b"2")])
    manifest_df = build_file_manifest(
        folders.read_folder_tree(spark, str(tmp_path), "")
    ).filter("file_path = 'wanted'")
    assert (
        "EqualTo(file_path,wanted)" in get_physical_plan(manifest_df)
        and get_physical_plan(manifest_df).count("_digests(") == 1
    )
    assert_rows(manifest_df, [("wanted", 1, sha256(b"1"))])


def test_zip_detection_matches_for_file_references_and_inline_bytes(
    spark, tables, tmp_path
):
    payloads = [b"PK\x05\x06" + bytes(size) for size in (0, 17, 18, 19, 65_553, 65_554)]
    payloads += [
        b"",
        bytes(contents.BLOCK_BYTES) + payloads[2],
        payloads[2] + bytes(contents.BLOCK_BYTES),
    ]
    files = [landing_file(f"{i}.xlsx", payload) for i, payload in enumerate(payloads)]
    write_tree(tmp_path / "tree", files)
    scan_df = scan_landing(folders.read_folder_tree(spark, str(tmp_path / "tree"), ""))
    assert_rows(scan_df, scan_landing(tables("lake_files", files)))
    assert scan_df.filter("status = 'valid'").count() == 4


def test_hashing_and_copying_use_bounded_memory(tmp_path):
    size = 30 * contents.BLOCK_BYTES
    digest = write_sparse_file(tmp_path / "lake/large", size)
    batch = make_reference_batch(tmp_path / "lake", "large")

    def copy_and_verify():
        yield from contents._copy_batches(
            (tmp_path / "replica").as_uri(), iter([batch])
        )
        replica_refs = make_reference_batch(tmp_path / "replica", "large")["file_ref"]
        assert contents._digests(replica_refs).to_pylist() == [
            {"size_bytes": size, "sha256": digest}
        ]

    proxy_pool = pa.proxy_memory_pool(pa.default_memory_pool())
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(proxy_pool)
    try:
        _, peak = measure_rows_and_peak_memory(copy_and_verify())
    finally:
        pa.set_memory_pool(default_pool)
    assert peak + proxy_pool.max_memory() < 5 * contents.BLOCK_BYTES


def test_copy_leaves_no_partial_files_after_failure_or_concurrent_write(
    tmp_path, monkeypatch
):
    write_tree(tmp_path / "lake", [file_row("a", b"ours")])
    replica_dir = tmp_path / "replica"

    def copy_with_hook(hook):
        monkeypatch.setattr(
            shutil, "copyfileobj", lambda src, dst, _: (dst.write(src.read(2)), hook())
        )
        list(
            contents._copy_batches(
                replica_dir.as_uri(),
                iter([make_reference_batch(tmp_path / "lake", "a", "absent")]),
            )
        )

    def inject_failure():
        assert not (replica_dir / "a").exists()
        raise InjectedError

    with pytest.raises(InjectedError):
        copy_with_hook(inject_failure)
    assert not tree_state(replica_dir)
    copy_with_hook(lambda: (replica_dir / "a").write_bytes(b"theirs"))
    assert [path.read_bytes() for path in replica_dir.iterdir()] == [b"theirs"]
