"""Loads from the fetched page log into the stored tables.

`PageLoad` derives everything the loads need from one page log: latest pages,
chains and extracted rows, each defined once and shared. Every `ingest_*`
function merges one batch into a `TableStore` and publishes a new snapshot;
`ingest_all` runs the whole dependency order and publishes all six tables in
one manifest at the end, so a stopped run leaves the previous tables in force
and a rerun recomputes the same result (keys are assigned deterministically).
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger import schemas as S
from sunledger.functions.urls import GENERATION_KINDS, LIST_KINDS, page_kind
from sunledger.operators import chains as CH
from sunledger.operators import extract as X
from sunledger.operators import merge as M
from sunledger.operators import normalize as N
from sunledger.operators.lookup import validate_rows
from sunledger.operators.pages import latest_fetches, latest_pages
from sunledger.session import cut_lineage
from sunledger.sources.store import TableStore

LISTING_COLUMNS = ["country_sid", "name", "id"]
LOCATION_COLUMNS = ["latitude", "longitude"]
FACT_VALUES = {
    "daily": [n for n, _ in S.DAILY_MEASURES],
    "weekly": [n for n, _ in S.PERIOD_MEASURES],
    "monthly": [n for n, _ in S.PERIOD_MEASURES],
    "yearly": [n for n, _ in S.PERIOD_MEASURES],
}


class PageLoad:
    """Shared derivations of one page log.

    Pages of generation lists are parsed once, into a table of their cells. With
    `materialize=True` the latest pages of other kinds are written once too, and the
    lists of all `kinds` are assembled together, for jobs that need several of them.
    """

    def __init__(self, pages: DataFrame, legacy: bool = False, materialize: bool = False,
                 kinds: list[str] = LIST_KINDS):
        self.pages = pages
        self.legacy = legacy
        self.materialize = materialize
        self.kinds = kinds
        self._by_kind: dict[str, DataFrame] = {}
        self._parsed: dict[str, DataFrame] = {}

    @cached_property
    def latest(self) -> DataFrame:
        """Latest pages of all kinds that hold no generation."""
        latest = latest_pages(self.pages, kinds=["ranking", "specs", "map"])
        return cut_lineage(latest) if self.materialize else latest

    def _fetches(self, kind: str) -> DataFrame:
        """Fetches of a kind of generation list, with their cells."""
        if kind not in self._parsed:
            kinds = [k for k in GENERATION_KINDS if k in self.kinds] if self.materialize else [kind]
            parsed = cut_lineage(X.read_generation_lists(self.pages, kinds))
            for k in kinds:
                self._parsed[k] = parsed if kinds == [k] else parsed.where(page_kind(F.col("url")) == k)
        return self._parsed[kind]

    def _nodes(self, kind: str) -> DataFrame:
        if kind not in GENERATION_KINDS:
            return CH.list_nodes(self.pages, [kind])
        return latest_fetches(self._fetches(kind), ["fetched_at", "next_url"])

    @cached_property
    def chains(self) -> CH.Chains:
        if not self.materialize:
            return CH.assemble_page_chains(self.pages)
        return CH.assemble_from_nodes(reduce(DataFrame.unionByName, [self._nodes(k) for k in self.kinds]))

    def chain_pages(self, kind: str) -> DataFrame:
        """Pages of the chains of one kind of list."""
        if self.materialize or "chains" in self.__dict__:
            return self.chains.pages
        if kind not in self._by_kind:
            self._by_kind[kind] = CH.assemble_from_nodes(self._nodes(kind)).pages
        return self._by_kind[kind]

    @cached_property
    def countries(self) -> DataFrame:
        return X.extract_countries(self.latest)

    def listings(self, names: DataFrame) -> DataFrame:
        return X.extract_systems(self.latest, self.chain_pages("ranking"), names, legacy=self.legacy)

    @cached_property
    def specs(self) -> DataFrame:
        return N.normalize_systems(X.extract_system_specs(self.latest))

    @cached_property
    def locations(self) -> DataFrame:
        return X.extract_system_locations(self.latest)

    @cached_property
    def daily_rows(self) -> DataFrame:
        return X.extract_daily_rows(latest_fetches(self._fetches("daily"), ["cells"]), self.chain_pages("daily"))

    def read_period_rows(self) -> DataFrame:
        """Rows of weekly, monthly and yearly pages, for jobs that go through them once."""
        return X.extract_period_rows(latest_fetches(self._fetches("period"), ["cells"]), self.chain_pages("period"))

    @cached_property
    def period_rows(self) -> DataFrame:
        """Rows of weekly, monthly and yearly pages; a full load, which needs all three, writes them once."""
        return cut_lineage(self.read_period_rows()) if self.materialize else self.read_period_rows()

    def batch(self, table: str) -> DataFrame:
        """Typed generation records of complete chains for a fact table."""
        if table == "daily":
            return N.build_daily(self.daily_rows, self.legacy)
        build = {"weekly": N.build_weekly, "monthly": N.build_monthly, "yearly": N.build_yearly}[table]
        return build(self.period_rows, self.legacy)


def merge_countries(target: DataFrame, load: PageLoad) -> DataFrame:
    """Country table after merging extracted countries on sid (extracted names win)."""
    batch = load.countries.filter(F.col("sid").isNotNull()).withColumn("_seq", F.col("name"))
    return M.upsert_by_key(target, batch, ["sid"], ["name"], seq=["_seq"])


def system_patches(load: PageLoad, names: DataFrame, parts: list[str]) -> dict:
    patches = {}
    if "listing" in parts:
        patches["listing"] = (load.listings(names), LISTING_COLUMNS)
    if "specs" in parts:
        patches["specs"] = (load.specs, X.SPEC_FIELDS)
    if "location" in parts:
        patches["location"] = (load.locations, LOCATION_COLUMNS)
    return patches


def merge_systems(target: DataFrame, load: PageLoad, names: DataFrame,
                  parts: list[str]) -> tuple[DataFrame, DataFrame]:
    """System table after the listing, specs and/or location patches; plus rejected sids."""
    return M.patch_columns(
        target, system_patches(load, names, parts), key="sid",
        optional={"listing": ["id"]}, required=["country_sid"],
    )


def merge_facts(table: str, target: DataFrame, systems: DataFrame, load: PageLoad) -> tuple[DataFrame, DataFrame]:
    """A fact table after upserting the validated batch; plus the rejected batch rows."""
    batch = load.batch(table)
    checked = cut_lineage(validate_rows(batch, systems, S.REQUIRED[table][1:]))
    accepted = checked.filter(F.col("accepted"))
    rejected = checked.filter(~F.col("accepted"))
    merged = M.upsert_by_key(target, accepted, S.MERGE_KEYS[table], FACT_VALUES[table])
    return merged, rejected


def loaded_facts(table: str, target: DataFrame, systems: DataFrame, load: PageLoad, values: list[str]) -> DataFrame:
    """One row per key of a fact table as a load leaves it, with some of its values and the page's url.

    The url is NULL where the stored record stays; of those with one key the greatest
    pk counts. Without new keys to number, this is a single aggregate.
    """
    keys, order = S.MERGE_KEYS[table], ["fetched_at", "page_no", "row_pos"]
    batch = validate_rows(load.batch(table), systems, S.REQUIRED[table][1:]).where("accepted")
    rows = batch.select(*keys, *values, "url", F.lit(True).alias("_new"), *order).unionByName(
        target.select(*keys, *values, F.lit(False).alias("_new"), "pk"), allowMissingColumns=True)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "url"), F.struct("_new", *order, "pk")).alias("_w"))
    return latest.select(*keys, "_w.*")


def ingest_countries(store: TableStore, load: PageLoad) -> DataFrame:
    merged = merge_countries(store.scan_table("country"), load)
    store.publish({"country": merged}, keep=["action"])
    return store.read_with_actions("country")


def ingest_systems(store: TableStore, load: PageLoad, parts: list[str]) -> DataFrame:
    names = X.country_names(store.scan_table("country"), load.countries)
    merged, rejected = merge_systems(store.scan_table("system"), load, names, parts)
    store.publish({"system": merged}, quarantine={"system": rejected}, keep=["action"])
    return store.read_with_actions("system")


def ingest_facts(store: TableStore, load: PageLoad, table: str) -> DataFrame:
    merged, rejected = merge_facts(table, store.scan_table(table), store.scan_table("system"), load)
    store.publish({table: merged}, quarantine={table: rejected}, keep=["action"])
    return store.read_with_actions(table)


def merge_all(store: TableStore, load: PageLoad) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """All six tables as a load leaves them, and the rejected rows of each; nothing is published."""
    countries = cut_lineage(merge_countries(store.scan_table("country"), load))
    names = countries.select("sid", "name")
    systems, sys_rejected = merge_systems(
        store.scan_table("system"), load, names, ["listing", "specs", "location"]
    )
    systems = cut_lineage(systems)
    results = {"country": countries, "system": systems}
    quarantine = {"system": cut_lineage(sys_rejected)}
    for table in ("daily", "weekly", "monthly", "yearly"):
        results[table], quarantine[table] = merge_facts(table, store.scan_table(table), systems, load)
    return results, quarantine


def preview_load(store: TableStore, load: PageLoad) -> DataFrame:
    """Every stored value that `ingest_all` would change, as text before and after; the store stays as it is."""
    changes = None
    for table, after in merge_all(store, load)[0].items():
        before = store.scan_table(table)
        columns = [c for c in before.columns if c != "pk"]
        pairs = before.alias("old").join(after.select("pk", *columns).alias("new"), "pk")
        cells = F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
            F.col(f"new.{c}").cast("string").alias("new_value"),
            F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")).alias("same")) for c in columns])
        part = pairs.select(F.lit(table).alias("table"), "pk", F.col("old.sid").alias("sid"), F.explode(cells).alias("c")).where(
            "not c.same").select("table", "pk", "sid", "c.column_name", "c.old_value", "c.new_value")
        changes = part if changes is None else changes.unionByName(part)
    return changes


def ingest_all(store: TableStore, load: PageLoad) -> DataFrame:
    """Load all six tables in dependency order and publish them together.

    Returns one row per (table, action) with its row count; 'rejected' counts
    quarantined batch rows.
    """
    spark = load.pages.sparkSession
    results, quarantine = merge_all(store, load)
    store.publish(results, quarantine=quarantine, keep=["action"])

    summary = None
    for table in S.TABLES:
        counts = store.read_with_actions(table).groupBy("action").count()
        part = counts.select(F.lit(table).alias("table"), "action", F.col("count").alias("rows"))
        summary = part if summary is None else summary.unionByName(part)
    for table, df in quarantine.items():
        n = spark.read.parquet(_quarantine_path(store, table)).count()
        if n:
            row = spark.createDataFrame([(table, "rejected", n)], "table string, action string, rows bigint")
            summary = summary.unionByName(row)
    return summary


def _quarantine_path(store: TableStore, table: str) -> str:
    version = store.manifest()["country"][0].rsplit("/", 1)[-1]
    return f"{store.root}/quarantine/{table}/{version}"
