"""Input table schemas and readers. Each table is stored in a data folder as `<name>.parquet`, a file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millwright.model import (
    ANNUAL_COLUMNS,
    CLASSIFIED_COLUMNS,
    FACT_COLUMNS,
    SILVER_TYPES,
    to_ddl,
)
from millwright.sources import storage
from millwright.sources.contents import FILE_SCHEMA
from millwright.sources.folders import read_folder_tree, read_listed_files

_EVIDENCE_SCHEMA = "run_id string, stage string, written_at timestamp, body_json string"
SCHEMAS = {
    "lake_files": FILE_SCHEMA,
    "replica_files": FILE_SCHEMA,
    "run_evidence": _EVIDENCE_SCHEMA,
    "archive_files": f"archive_id bigint, {FILE_SCHEMA}",
    "archive_evidence": f"archive_id bigint, {_EVIDENCE_SCHEMA}",
    "annual_sheet": to_ddl(
        {"row_no": "bigint"} | dict.fromkeys(ANNUAL_COLUMNS, "string")
    ),
    "legacy_sheet": to_ddl(
        {"row_no": "bigint"} | dict.fromkeys(ANNUAL_COLUMNS, "string")
    ),
    "classified_sheet": to_ddl(
        {"row_no": "bigint"} | dict.fromkeys(CLASSIFIED_COLUMNS, "string")
    ),
    "work_orders": to_ddl(SILVER_TYPES),
    "order_tags": "order_id string, tag_kind string, tag_value string, tag_rank int",
    "label_aliases": (
        "asset_label string, standard_label string, map_version int, review_status string, review_note string"
    ),
    "warehouse_fact": to_ddl(
        {name: SILVER_TYPES.get(name, "bigint") for name in FACT_COLUMNS}
    ),
    "warehouse_assets": "asset_key bigint, asset_label string",
    "warehouse_codes": (
        "code_key bigint, dim_name string, code_label string, order_year smallint, order_month tinyint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that validate the stored columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed table of all work orders."""
    return read_table(spark, data_dir, "work_orders")


def read_lake(spark: SparkSession, root: str, folder: str = "") -> DataFrame:
    """Read the data lake files under `folder`, one row per file with its path, modification time and content.

    `root` either contains a `lake_files` table (preferred for millions of small files) or is the root of the lake's
    folder tree, whose files can be any size and are returned as references. If the tree has a `lake_listing` table,
    its `file_path` values are used instead of listing the file system.
    """

    def filter_by_folder(files_df: DataFrame) -> DataFrame:
        return (
            files_df.filter(col("file_path").startswith(f"{folder}/"))
            if folder
            else files_df
        )

    if storage.exists(spark, table_path(root, "lake_files")):
        return filter_by_folder(read_table(spark, root, "lake_files"))
    if storage.exists(spark, table_path(root, "lake_listing")):
        return read_listed_files(
            str(root),
            filter_by_folder(read_table_as_stored(spark, root, "lake_listing")),
        )
    return read_folder_tree(spark, str(root), folder)
