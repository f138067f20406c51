"""Synthetic archives: small data lakes of successive runs, with deliberately corrupted files and records."""

from random import Random

from millwright.model import (
    ANNUAL_WORKBOOK,
    CLASSIFIED_WORKBOOK,
    GOLD_LAYER,
    SILVER_LAYER,
)
from tests.support.tables import file_row, order, record, sha256, snapshot_bytes


def silver_run(run_id: str, orders: list[dict], **fields: object) -> tuple[dict, dict]:
    """Build a run's Silver file row and its approval record."""
    silver_file = file_row(
        SILVER_LAYER.location(run_id), snapshot_bytes(SILVER_LAYER, orders)
    )
    checksum_fields = {
        "parquet": silver_file["file_path"],
        "sha256_parquet": sha256(silver_file["file_bytes"]),
    }
    return silver_file, record(run_id, "AB04", **checksum_fields | fields)


def mirror_entries(files: list[dict]) -> list[dict]:
    """Build mirror manifest entries that mark each file as uploaded and verified."""
    return [
        {
            "path": row["file_path"],
            "sha256": sha256(row["file_bytes"]),
            "status": "ENVIADO_VERIFICADO",
        }
        for row in files
    ]


def with_archive_id(archive_id: int, rows: list[dict]) -> list[dict]:
    """Return copies of the file or record rows with `archive_id` set."""
    return [row | {"archive_id": archive_id} for row in rows]


def edge_case_archives(rng: Random) -> dict[str, list[dict]]:
    """Generate both archive tables. Archive 0 has a third of the runs, and run and order IDs repeat across archives."""
    tables = {
        "archive_files": with_archive_id(-1, [file_row("notes.txt", b"")]),
        "archive_evidence": [],
    }
    tables["archive_evidence"] += with_archive_id(
        -2, [record("m", "AZ02", arquivos_previstos=0)]
    )
    for archive_id in range(16):
        files, records = _generate_runs(rng, 3 if archive_id else 24)
        entries = mirror_entries(files)
        unverified = entries[0] | {"sha256": "0", "status": "ERRO"}
        faults = [[], [], [], entries[:1], [None, 7, {"path": "lost"}], [unverified]]
        manifest_entries = entries[archive_id % 5 == 4 :] + faults[archive_id % 6]
        records += [
            record("m1", "AZ02", arquivos_previstos=0, arquivos=[]),
            record(
                "m2", "AZ02", arquivos_previstos=len(files), arquivos=manifest_entries
            ),
            record("m3", "AZ02", "EM_ANDAMENTO"),
        ]
        files.append(file_row("quality/~$open.xlsx", b"lock"))
        if archive_id % 7 == 3:
            files.append(
                file_row(
                    "datalake/02_silver/r00/copy/os_2022_silver.parquet",
                    files[0]["file_bytes"],
                )
            )
        tables["archive_files"] += with_archive_id(archive_id, files)
        tables["archive_evidence"] += with_archive_id(archive_id, records)
    return tables


def _generate_runs(rng: Random, num_runs: int) -> tuple[list[dict], list[dict]]:
    files, records = [], []
    for index in range(num_runs):
        run_id = f"r{index:02d}"
        overrides = [{}] * 6 + [
            {"total_value": "11"},
            {"defect_text": ""},
            {"site": "f2"},
            {"order_id": None},
        ]
        orders = [
            order(n) | rng.choice(overrides)
            for n in range(4)
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2]))
        ]
        fault = rng.choice(
            [{}] * 12 + [{"status": "REPROVADO"}, {"sha256_parquet": "0"}]
        )
        silver, approval = silver_run(run_id, [] if index == 9 else orders, **fault)
        if index == 5:
            silver["file_bytes"] = snapshot_bytes(GOLD_LAYER, [])
            approval = record(
                run_id,
                "AB04",
                parquet=silver["file_path"],
                sha256_parquet=sha256(silver["file_bytes"]),
            )

        workbooks = [
            rng.choice([b"%d" % index] * 6 + [b"edited", b"0"]) for _ in range(2)
        ]
        hashes = dict.fromkeys(
            ("sha256_origem", "sha256_manual"), sha256(b"%d" % index)
        )
        row_counts = {
            "linhas_origem": 4,
            "linhas_manual": rng.choice([4, 4, 4, 4.0, 3]),
        }
        records += [
            approval,
            record(f"c{index}", "AB03", **hashes, **row_counts),
            record(f"d{index}", "AB03", **hashes),
        ]
        files += [
            silver,
            file_row(
                CLASSIFIED_WORKBOOK % run_id, None if index == 7 else workbooks[1]
            ),
        ]
        files += [file_row(ANNUAL_WORKBOOK % run_id, workbooks[0])] * (index != 8)
    return files, records
