"""Test data builders for the input tables. Each builder returns a valid row unless a column is overridden."""

import hashlib
import io
import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millwright.model import MONTH_NAMES, Layer, to_ddl
from millwright.sources.tables import SCHEMAS, read_table

NOON = datetime(2022, 1, 15, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,3)": pa.decimal128(18, 3),
}


def arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema string. Decimals may be given as strings or integers."""
    types = dict(re.findall(r"(\w+) (\w+(?:\(.*?\))?)", schema))
    decimal_columns = [
        name for name, dtype in types.items() if dtype.startswith("decimal")
    ]
    typed_rows = [
        {
            **row,
            **{
                name: Decimal(row[name])
                for name in decimal_columns
                if row.get(name) is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        typed_rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()}),
    )


def write_table(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to `folder` as the Parquet input table `name`."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet")


def read_stored_rows(folder: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


@dataclass(frozen=True)
class TableFactory:
    """Creates DataFrames from test rows, each stored in its own directory."""

    spark: SparkSession
    root: Path
    numbers: count = field(default_factory=count)

    def __call__(self, name: str, rows: Iterable[Mapping]) -> DataFrame:
        folder = self.root / str(next(self.numbers))
        write_table(folder, name, rows)
        return read_table(self.spark, str(folder), name)


def code(number: object) -> str:
    """Format an order number as an order code."""
    return f"OSM.MQ/EQ-{number}F2"


def sha256(content: bytes | None) -> str | None:
    """Return the file checksum used in evidence records, or None if `content` is None."""
    return None if content is None else hashlib.sha256(content).hexdigest()


def order(
    number: object, value: object = "10", month: int = 1, **columns: object
) -> dict:
    """Build a maintenance order row for 2022."""
    return {
        "order_id": code(number),
        "order_year": 2022,
        "order_month": month,
        "month_name": MONTH_NAMES[month - 1],
        "sector": "geral",
        "provider": "OFICINA",
        "order_type": "MANUTENÇÃO",
        "control_number": None,
        "defect_text": None,
        "asset_label": "ESTEIRA",
        "site": "F2",
        "service_text": None,
        "parts_text": "EIXO",
        "quantity": "1",
        "unit_price": value,
        "total_value": value,
    } | columns


def sheet_row(
    number: int, value: str = "10", month: int = 1, **overrides: object
) -> dict:
    """Build the sheet row for order `number`, consistent with `form(number, (1, "EIXO", value, value))`."""
    return order(number, value, month) | {"row_no": number + 1} | overrides


def file_row(path: str, content: bytes | None, modified_at: datetime = NOON) -> dict:
    """Build a file table row."""
    return {"file_path": path, "modified_at": modified_at, "file_bytes": content}


def landing_file(
    name: str, content: bytes | None, month: int = 1, modified_at: datetime = NOON
) -> dict:
    """Build the row for a file in a monthly landing folder."""
    return file_row(
        f"datalake/00_landing/{month:02d}_{MONTH_NAMES[month - 1]}_2022/{name}",
        content,
        modified_at,
    )


def record(
    run_id: str, stage: str, /, status: str | None = "APROVADO", **fields: object
) -> dict:
    """Build an evidence table row."""
    body = {"etapa": stage, "run_id": run_id, "status": status} | fields
    return {
        "run_id": run_id,
        "stage": stage,
        "written_at": NOON,
        "body_json": json.dumps(body, indent=1),
    }


def snapshot_bytes(layer: Layer, rows: Iterable[Mapping]) -> bytes:
    """Serialize rows as a single-file Parquet snapshot using the layer's stored column names."""
    buffer = io.BytesIO()
    pq.write_table(
        arrow_table(rows, to_ddl(layer.types)).rename_columns(list(layer.stored_types)),
        buffer,
    )
    return buffer.getvalue()


def tree_state(root: str | Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of every file under `root`, so tests can verify nothing changed."""
    files = filter(Path.is_file, Path(root).rglob("*"))
    return {str(path): (path.stat().st_size, path.stat().st_mtime_ns) for path in files}
