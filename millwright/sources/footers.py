"""Read Parquet footer metadata without decoding data pages. Only the end of a large referenced file is read."""

from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from millwright.sources.contents import decoded_schema, open_content, split_contents

_FOOTER = pa.struct(
    {"row_count": pa.int64(), "row_groups": pa.int64(), "names": pa.list_(pa.string())}
)


def read_footers(files: DataFrame) -> DataFrame:
    """Replace each file's content with its `footer` (`row_count`, `row_groups`, column `names`); null if unreadable."""
    return files.mapInArrow(
        _read_footer_batches, decoded_schema(files, pa.schema({"footer": _FOOTER}))
    )


def _read_footer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_footer(content: pa.Scalar) -> tuple | None:
        with suppress(OSError, ValueError, NotImplementedError), open_content(
            content
        ) as stream:
            parquet_file = pq.ParquetFile(stream)
            return (
                parquet_file.metadata.num_rows,
                parquet_file.num_row_groups,
                parquet_file.schema_arrow.names,
            )
        return None

    for files, contents in map(split_contents, batches):
        yield files.append_column(
            "footer", pa.array(map(read_footer, contents), _FOOTER)
        )
