"""A folder of stored tables, published as immutable snapshots.

Layout under the store root:

    tables/<name>/<version>/        Parquet files of one snapshot of a table
    quarantine/<name>/<version>/    rejected batch rows with a `reason`
    manifests/v=<version>/          JSON rows (table, path), one for each folder of a table

A load writes every new snapshot first and the manifest last, so readers see
the previous set of tables or the new one, never a mix, and a load that stops
midway leaves the previous manifest in force. Files are never overwritten or
deleted: a rerun simply writes a newer version. One writer at a time is assumed.
A table can be kept in parts, folders that a load replaces one by one, so that a
small change doesn't write the whole table again.
Stored snapshots may carry an extra `action` column recording what the load
did to each row; readers apply the declared schema and never see it.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from sunledger.schemas import SOURCES, TABLES
from sunledger.sources.tables import table_path


def _exact_cast(df: DataFrame, name: str, target) -> Column:
    """ANSI cast that also fails when a numeric target would round or cut the value."""
    source = df.schema[name].dataType
    cast = F.col(name).cast(target)
    if isinstance(target, NumericType) and isinstance(source, NumericType) and source != target:
        changed = F.col(name).isNotNull() & (cast.cast(source) != F.col(name))
        message = F.concat(F.lit(f"value of {name} does not fit {target.simpleString()}: "),
                           F.col(name).cast("string"))
        return F.when(changed, F.raise_error(message).cast(target)).otherwise(cast)
    return cast


def conform(df: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Cast to a declared schema with ANSI casts, so a value that does not fit fails the job."""
    keep = keep or []
    cols = [
        (_exact_cast(df, f.name, f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols, *[c for c in keep if c in df.columns])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def _is_part(path: str, column: str) -> bool:
    return path.rsplit("/", 1)[-1].startswith(f"{column}=")


class TableStore:
    """Stored tables under `root`, optionally seeded from a folder of 'pv_<name>' inputs.

    A table without a published snapshot reads from the seed folder, so a store
    can start from the tables an earlier system left behind.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None,
                 seed_prefix: str = "pv_"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.seed_prefix = seed_prefix
        self._manifest: dict[str, list[str]] | None = None

    # -- reading -----------------------------------------------------------
    def manifest(self) -> dict[str, list[str]]:
        """Table name to the folders of its snapshot, from the newest complete manifest."""
        if self._manifest is None:
            if not path_exists(self.spark, f"{self.root}/manifests"):
                self._manifest = {}
                return self._manifest
            try:
                rows = self.spark.read.json(f"{self.root}/manifests")
            except AnalysisException:
                self._manifest = {}
                return self._manifest
            if "v" not in rows.columns:
                self._manifest = {}
                return self._manifest
            newest = rows.agg(F.max("v")).first()[0]
            picked = rows.filter(F.col("v") == newest).select("table", "path").collect()
            self._manifest = {}
            for r in picked:
                self._manifest.setdefault(r["table"], []).append(r["path"])
        return self._manifest

    def scan_table(self, name: str) -> DataFrame:
        """All rows of a stored table with its declared schema; unknown names are an error."""
        schema = self._schema(name)
        paths = self.manifest().get(name)
        if paths is None:
            seed_name = self._seed_name(name)
            if self.seed is None or seed_name is None:
                raise ValueError(f"table {name!r} has no published snapshot")
            paths = [table_path(self.seed, seed_name)]
        return self.spark.read.schema(schema).parquet(*paths)

    def in_parts(self, name: str, column: str) -> bool:
        """Whether the published table is kept in parts by `column`."""
        return all(_is_part(p, column) for p in self.manifest().get(name, [""]))

    def scan_parts(self, name: str, column: str, values: list[int]) -> DataFrame:
        """The rows in some parts of a table that is kept in parts by `column`."""
        wanted = {f"{column}={v}" for v in values}
        paths = [p for p in self.manifest()[name] if p.rsplit("/", 1)[-1] in wanted]
        schema = self._schema(name)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read_with_actions(self, name: str) -> DataFrame:
        """The published snapshot of a table including its `action` column."""
        return self.spark.read.parquet(*self.manifest()[name])

    def _schema(self, name: str) -> StructType:
        if name in TABLES:
            return TABLES[name]
        if name in SOURCES:
            return SOURCES[name]
        raise ValueError(f"unknown table {name!r}")

    def _seed_name(self, name: str) -> str | None:
        if name in SOURCES:
            return name
        if name in TABLES:
            return self.seed_prefix + name
        return None

    # -- writing -----------------------------------------------------------
    def publish(self, tables: dict[str, DataFrame], quarantine: dict[str, DataFrame] | None = None,
                keep: list[str] | None = None,
                parts: dict[str, tuple[str, list[int]]] | None = None) -> dict[str, list[str]]:
        """Write new snapshots of `tables` (and quarantined rows), then publish them together.

        Tables not named keep their current snapshot. `parts` maps a table to a column and
        its values: the rows given replace these parts of the table, and its other parts
        stay. A table that isn't in parts yet is replaced as a whole. Returns the new manifest.
        """
        version = f"{time.time_ns():020d}"
        paths = dict(self.manifest())
        for name, df in tables.items():
            path = f"{self.root}/tables/{name}/{version}"
            if name in (parts or {}):
                column, values = parts[name]
                rows = conform(df, self._schema(name), [*(keep or []), column]).hint("rebalance", column)
                rows.write.mode("errorifexists").partitionBy(column).parquet(path)
                written = [f"{path}/{column}={v}" for v in values]
                replaced = {p.rsplit("/", 1)[-1] for p in written}
                stay = [p for p in paths.get(name, []) if _is_part(p, column) and p.rsplit("/", 1)[-1] not in replaced]
                paths[name] = stay + [p for p in written if path_exists(self.spark, p)] or [path]
            else:
                conform(df, self._schema(name), keep).write.mode("errorifexists").parquet(path)
                paths[name] = [path]
        for name, df in (quarantine or {}).items():
            df.write.mode("errorifexists").parquet(f"{self.root}/quarantine/{name}/{version}")
        rows = [(t, p) for t, folders in sorted(paths.items()) for p in folders]
        manifest = self.spark.createDataFrame(rows, "table string, path string").coalesce(1)
        manifest.write.mode("errorifexists").json(f"{self.root}/manifests/v={version}")
        self._manifest = paths
        return paths

    def quarantined(self, name: str) -> DataFrame | None:
        """All quarantined rows of a table across loads (None when there are none)."""
        try:
            return self.spark.read.option("recursiveFileLookup", "true").parquet(
                f"{self.root}/quarantine/{name}"
            )
        except AnalysisException:
            return None


def write_table_snapshot(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Persist `df` as table `name` under its declared schema and read it back."""
    store.publish({name: df})
    return store.scan_table(name)
