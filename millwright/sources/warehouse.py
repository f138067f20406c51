"""Versioned warehouse storage: the six star schema tables as Parquet folders, published atomically.

The fact table is partitioned by month and optionally bucketed by order id. Each dimension is a list of segments, each
holding the members added by one version. A version references its partitions and segments by location, so unchanged
data is shared with the previous version.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import regexp_extract

from millwright.errors import require
from millwright.model import (
    DIMENSIONS,
    FACT_COLUMNS,
    MONTH_DIMENSION,
    SILVER_TYPES,
    to_ddl,
)
from millwright.session import run_in_parallel
from millwright.sources import storage
from millwright.sources.buckets import (
    get_order_bucket_count,
    read_bucketed,
    write_bucketed,
)
from millwright.sources.tables import read_table
from millwright.sources.workspace import Workspace

_TABLE_COLUMNS = {"fact": FACT_COLUMNS} | {
    f"dim_{dimension.name}": (dimension.key, *dimension.columns)
    for dimension in DIMENSIONS
}
# A dimension with this many segments is compacted into one on the next append.
_MAX_SEGMENTS = 32

# Maps each dimension name to a DataFrame of its key and attribute columns.
Members = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Star:
    """The six tables of a star schema. Key constraints are not enforced.

    `hot_hashes` holds the `hot_key_hashes` of the fact table's key columns, if known. `buckets` is the fact table's
    bucket count by order id, or 0 if it is not bucketed.
    """

    fact: DataFrame
    members: Members
    hot_hashes: Sequence[int] | None = None
    buckets: int = 0


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from the input tables, where the four small dimensions share `warehouse_codes`."""
    codes_df = read_table(spark, data_dir, "warehouse_codes")
    members = {"asset": read_table(spark, data_dir, "warehouse_assets")}
    for dimension in DIMENSIONS:
        if dimension.name not in members:
            column_mapping = {"code_key": dimension.key, "code_label": dimension.label}
            dim_df = codes_df.filter(
                codes_df.dim_name == dimension.name
            ).withColumnsRenamed(column_mapping)
            members[dimension.name] = dim_df.select(dimension.key, *dimension.columns)
    return Star(read_table(spark, data_dir, "warehouse_fact"), members)


@dataclass(frozen=True)
class Version:
    """A snapshot of all six tables. It is not visible to readers until the warehouse publishes it."""

    warehouse: "Warehouse"
    number: int
    location: str
    # Maps each month partition folder of the fact table to the location of the version that wrote it.
    months: Mapping[str, str] = field(default_factory=dict)
    # Maps each dimension name to the locations of the versions that wrote its segments.
    segments: Mapping[str, list[str]] = field(default_factory=dict)
    buckets: int = 0

    def star(self) -> Star:
        """Read all six tables at this version."""
        fact_df = (
            self._bucketed_fact()
            if self.buckets and self.months
            else self._plain_fact()
        )
        return Star(fact_df.select(*FACT_COLUMNS), self.members(), buckets=self.buckets)

    def members(self) -> Members:
        """Read the five dimension tables at this version."""

        def read_dimension(name: str) -> DataFrame:
            segment_paths = [
                self.path(f"dim_{name}", location)
                for location in self.segments.get(name, ())
            ]
            return self._reader(f"dim_{name}").parquet(*segment_paths)

        return {
            dimension.name: read_dimension(dimension.name) for dimension in DIMENSIONS
        }

    def write_members(
        self, overwrites: Members, appends: Members | None = None
    ) -> "Version":
        """Replace the dimensions in `overwrites`, append to those in `appends`, and return the updated version."""
        tables = {**overwrites, **(appends or {})}
        retained_segments = {
            name: self.segments.get(name, [])
            for name in tables.keys() - overwrites.keys()
        }
        for name in [
            name
            for name, locations in retained_segments.items()
            if len(locations) >= _MAX_SEGMENTS
        ]:
            tables[name], retained_segments[name] = (
                self.members()[name].unionByName(tables[name]),
                [],
            )
        run_in_parallel(
            self.warehouse.spark,
            *(partial(self._write, f"dim_{name}", df) for name, df in tables.items()),
        )
        updated_segments = {
            name: [*retained_segments.get(name, ()), self.location] for name in tables
        }
        return replace(self, segments={**self.segments, **updated_segments})

    def write_fact(
        self, df: DataFrame, replaced_months: Collection[int | None] | None = None
    ) -> "Version":
        """Replace the fact partitions in `replaced_months` (default: all) with `df` and return the updated version."""
        if self.buckets:
            write_bucketed(
                _cast_to_schema("fact", df),
                self.path("fact"),
                "order_id",
                self.buckets,
                MONTH_DIMENSION.key,
            )
        else:
            self._write("fact", df, partitionBy=MONTH_DIMENSION.key)
        new_partitions = [
            name
            for name in storage.list_names(self.warehouse.spark, self.path("fact"))
            if "=" in name
        ]
        replaced = (
            self.months
            if replaced_months is None
            else set(map(_month_partition_folder, replaced_months))
        )
        retained_partitions = {
            month: location
            for month, location in self.months.items()
            if month not in replaced
        }
        return replace(
            self,
            months=retained_partitions | dict.fromkeys(new_partitions, self.location),
        )

    def path(self, table: str, location: str | None = None) -> str:
        """Return the path of the `table` data written by this version, or by the version at `location`."""
        return f"{self.warehouse.root}/{location or self.location}/{table}"

    def _plain_fact(self) -> DataFrame:
        paths_by_base = defaultdict(list)
        for month, location in self.months.items():
            base = self.path("fact", location)
            paths_by_base[base].append(f"{base}/{month}")
        dfs = [
            self._reader("fact").option("basePath", base).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        return reduce(DataFrame.unionByName, dfs or [self._reader("fact").parquet()])

    def _bucketed_fact(self) -> DataFrame:
        # A union across versions would lose the bucketing metadata, so read all folders as one unpartitioned table.
        partition_paths = [
            f"{location}/fact/{month}" for month, location in self.months.items()
        ]
        spark = self.warehouse.spark
        root = self.warehouse.root
        fact_df = read_bucketed(
            spark,
            table_schema("fact"),
            root,
            "order_id",
            self.buckets,
            *partition_paths,
        )
        month_key = regexp_extract(
            "_metadata.file_path", "=([^/]*)/[^/]*$", 1
        ).try_cast("bigint")
        return fact_df.withColumn(MONTH_DIMENSION.key, month_key)

    def _write(self, table: str, df: DataFrame, **options: str) -> None:
        _cast_to_schema(table, df).write.parquet(self.path(table), **options)

    def _reader(self, table: str) -> DataFrameReader:
        return self.warehouse.spark.read.schema(table_schema(table))


@dataclass(frozen=True)
class Warehouse:
    """A versioned star schema stored under `root`. Readers always see a consistent snapshot of a single version."""

    spark: SparkSession
    root: str

    @classmethod
    def of(cls, workspace: Workspace) -> "Warehouse":
        """Return the warehouse in `workspace`."""
        return cls(workspace.spark, workspace.path("warehouse"))

    def current(self) -> Version:
        """Return the latest published version."""
        pointer = self._versions().latest()
        require(pointer, f"there is no warehouse at {self.root}")
        # If the pointer has no `segments` entry, each dimension is stored in full at the pointer's own location.
        return Version(
            self,
            **{"segments": {dim.name: [pointer["location"]] for dim in DIMENSIONS}}
            | pointer,
        )

    def ensure(self) -> Version:
        """Return the latest version, initializing the warehouse with six empty tables if there is none."""
        if not self._versions().latest():
            self.publish(Version(self, 0, self._versions().new_location()))
        return self.current()

    def successor(self, version: Version) -> Version:
        """Return the next, unwritten version with the same tables. A non-empty fact table keeps its bucket count."""
        buckets = (
            version.buckets if version.months else get_order_bucket_count(self.spark)
        )
        return replace(
            version,
            number=version.number + 1,
            location=self._versions().new_location(),
            buckets=buckets,
        )

    def publish(self, version: Version) -> None:
        """Commit `version` as the current version. Fails if a concurrent writer has published first."""
        metadata = {
            "months": version.months,
            "segments": version.segments,
            "buckets": version.buckets,
        }
        self._versions().publish(version.number, location=version.location, **metadata)

    def _versions(self) -> storage.VersionStore:
        return storage.VersionStore(self.spark, self.root)


def table_schema(table: str) -> str:
    """Return the DDL schema of `fact` or `dim_<name>`. The fact partition column comes last, matching read order."""
    column_types = _column_types(table)
    if table == "fact":
        column_types[MONTH_DIMENSION.key] = column_types.pop(MONTH_DIMENSION.key)
    return to_ddl(column_types)


def _cast_to_schema(table: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in _column_types(table).items()
        )
    )


def _month_partition_folder(key: int | None) -> str:
    return (
        f"{MONTH_DIMENSION.key}={'__HIVE_DEFAULT_PARTITION__' if key is None else key}"
    )


def _column_types(table: str) -> dict[str, str]:
    return {name: SILVER_TYPES.get(name, "bigint") for name in _TABLE_COLUMNS[table]}
