"""Keep the daily table current while fetched pages keep arriving.

The page log is read with Structured Streaming. Every micro-batch parses its own
daily-page fetches once and appends them to the state in the store: for each
fetch its url, time, Next link and table cells, never its HTML. The batch then
reassembles only the lists of the systems it touches, from the latest fetch of
every url (a late fetch with an older fetched_at never wins), and publishes their
daily records. State and daily table are kept in parts by system, of which a batch
reads and writes those it touches. The result after the last batch equals a
one-shot load over the whole page log.

A batch replayed after a restart appends its fetches again. That changes nothing,
since one fetch of each url counts, and the daily table is published as a whole.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger import schemas as S
from sunledger.functions import html as H
from sunledger.functions.urls import int_param, page_kind
from sunledger.operators import chains as CH
from sunledger.operators import extract as X
from sunledger.operators import normalize as N
from sunledger.operators.lookup import validate_rows
from sunledger.operators.merge import max_pk, upsert_by_key
from sunledger.session import cut_lineage, scratch_path
from sunledger.sources.store import TableStore, path_exists
from sunledger.sources.tables import table_path

DAILY_VALUES = [n for n, _ in S.DAILY_MEASURES]
KEYS = S.MERGE_KEYS["daily"]
PART = "part"
FETCHES = "url string, system bigint, fetch_id bigint, fetched_at timestamp_ntz, next_url string, cells array<array<string>>"
#: What tells one rejected row from another.
REJECT = ["sid", "url", "row_pos", "fetched_at", "reason"]


def system_of(url: Column) -> Column:
    """The system whose list a page belongs to; pages that name none go together."""
    return F.coalesce(int_param(url, "sid"), F.lit(-1).cast("bigint"))


class DailyPageStream:
    """A streaming load of the daily table from an arriving page log.

    `parts` is the number of parts by system in which state and daily table are kept;
    a stream keeps the number it first started with. A batch costs as much as the lists
    it touches, plus copying the other records of their parts, so choose more parts for
    more systems. A list is checked against the stored systems when one of its pages
    arrives. No other load may write the daily table while the stream runs.
    """

    def __init__(self, spark: SparkSession, store: TableStore, parts: int = 64):
        self.spark = spark
        self.store = store
        self.parts = parts
        self.state = f"{store.root}/stream_state"

    def _part(self, system: Column) -> Column:
        return F.pmod(F.xxhash64(system), F.lit(self.parts)).cast("int")

    def _append(self, rows: DataFrame, path: str, *columns: str) -> None:
        """Write rows in folders by `columns` and part; a part with very many rows is shared by several tasks."""
        rows.hint("rebalance", PART).write.mode("append").partitionBy(*columns, PART).parquet(path)

    def _read(self, path: str, schema, parts: list[int]) -> DataFrame:
        """The rows in some parts of a folder."""
        found = [p for p in (f"{path}/{PART}={n}" for n in parts) if path_exists(self.spark, p)]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def _first_base(self, base_daily: DataFrame) -> str:
        """Where the daily table is kept as it was when the stream first started."""
        marks = f"{self.state}/base_saved"
        if not path_exists(self.spark, f"{marks}/_SUCCESS"):
            path = f"{self.state}/base/{uuid.uuid4().hex}"
            self._append(base_daily.withColumn(PART, self._part(F.col("sid"))), path)
            mark = self.spark.range(0, 1, 1, 1).select(F.lit(path).alias("path"), F.lit(self.parts).alias("parts"))
            mark.write.mode("append").parquet(marks)
        saved = self.spark.read.schema("path string, parts int").parquet(marks).orderBy("path").first()
        self.parts = saved["parts"]
        return saved["path"]

    def _append_state(self, fetched: DataFrame) -> None:
        next_url = CH.next_url_of(F.col("url"), F.col("html"))
        cells = H.output_cells(F.col("html"))
        rows = fetched.select("url", system_of(F.col("url")).alias("system"), "fetch_id", "fetched_at",
                              next_url.alias("next_url"), cells.alias("cells"))
        leaves = F.coalesce(system_of(F.col("next_url")) != F.col("system"), F.lit(False)) & F.col("next_url").isNotNull()
        self._append(rows.withColumn("leaves", leaves.cast("int")).withColumn(PART, self._part(F.col("system"))),
                     f"{self.state}/fetches", "leaves")

    def _with_linked(self, touched: DataFrame) -> DataFrame:
        """`touched` and all systems joined to it by Next links from one system's list to another's.

        Sound sites have no such links. They are kept apart, so that looking for them costs nothing.
        """
        path = f"{self.state}/fetches/leaves=1"
        if not path_exists(self.spark, path):
            return touched
        links = self.spark.read.schema(FETCHES).parquet(path).select("system", system_of(F.col("next_url")).alias("to"))
        links = cut_lineage(links.unionByName(links.select(F.col("to").alias("system"), F.col("system").alias("to"))).distinct())
        newest = touched
        while True:
            reached = links.join(newest, "system", "left_semi").select(F.col("to").alias("system")).distinct()
            newest = cut_lineage(reached.join(touched, "system", "left_anti"))
            if newest.isEmpty():
                return touched
            touched = cut_lineage(touched.unionByName(newest))

    def _checked_rows(self, touched: DataFrame, parts: list[int]) -> DataFrame:
        """Typed records from the complete lists of the touched systems, accepted or with a reason."""
        fetches = reduce(DataFrame.unionByName, [
            self._read(f"{self.state}/fetches/leaves={n}", FETCHES, parts) for n in (0, 1)])
        best = F.max_by(F.struct("fetched_at", "next_url", "cells"), F.struct("fetched_at", "fetch_id"))
        latest = cut_lineage(fetches.join(touched, "system", "left_semi").groupBy("url").agg(best.alias("_b")).select(
            "url", F.lit("daily").alias("kind"), "_b.*"))
        chains = CH.assemble_from_nodes(latest.drop("cells"))
        batch = N.build_daily(X.extract_daily_rows(latest, chains.pages))
        return cut_lineage(validate_rows(batch, self.store.scan_table("system"), S.REQUIRED["daily"][1:]))

    def _new_rejects(self, checked: DataFrame) -> DataFrame:
        """Rejected rows that aren't in quarantine yet."""
        rejected = checked.filter(~F.col("accepted"))
        seen = self.store.quarantined("daily")
        if seen is None:
            return rejected
        seen = seen.select(*[F.col(c).alias(f"_{c}") for c in REJECT])
        return rejected.join(seen, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in REJECT]), "left_anti")

    def _publish(self, touched: DataFrame, parts: list[int]) -> None:
        checked = self._checked_rows(touched, parts)
        accepted = checked.filter(F.col("accepted"))
        in_parts = self.store.in_parts("daily", PART)
        current = self.store.scan_parts("daily", PART, parts) if in_parts else self.store.scan_table("daily")
        sids = touched.withColumnRenamed("system", "sid")
        base = self._read(self.base, S.TABLES["daily"], parts).join(sids, "sid", "left_semi")
        # Records that earlier batches created keep their keys while a complete list still has them.
        created = current.join(sids, "sid", "left_semi").join(base, KEYS, "left_anti").join(accepted, KEYS, "left_semi")
        merged = upsert_by_key(base.unionByName(created), accepted, KEYS, DAILY_VALUES, above=self.top_pk)
        self.top_pk += checked.count()  # at least as many as there are new keys
        others = current.join(sids, "sid", "left_anti").withColumn("action", F.lit("kept"))
        daily = merged.unionByName(others).withColumn(PART, self._part(F.col("sid")))
        self.store.publish({"daily": daily}, quarantine={"daily": self._new_rejects(checked)}, keep=["action"],
                           parts={"daily": (PART, parts if in_parts else list(range(self.parts)))})

    def process(self, batch: DataFrame, epoch: int) -> None:
        fetched = batch.filter((F.col("status") == 200) & (page_kind(F.col("url")) == "daily"))
        touched = cut_lineage(fetched.select(system_of(F.col("url")).alias("system")).distinct())
        if touched.isEmpty():
            return
        self._append_state(fetched)
        touched = self._with_linked(touched)
        parts = touched.select(self._part(F.col("system")).alias(PART)).distinct().collect()  # at most `self.parts`
        self._publish(touched, sorted(row[PART] for row in parts))

    def run(self, source: DataFrame, checkpoint: str, base_daily: DataFrame,
            available_now: bool = True):
        """Start the stream; `base_daily` is the daily table the loads merge into.

        A restarted stream goes on with the table that its first start was given.
        """
        self.base = self._first_base(base_daily)
        self.top_pk = max(max_pk(base_daily), max_pk(self.store.scan_table("daily")))
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def read_pages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The page log as a stream; `path` is a folder of Parquet files or one Parquet file."""
    reader = spark.readStream.schema(S.PAGES)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A single file: watch it through a one-file glob under its folder.
        folder, name = path.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{name[:-1]}[{name[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ingest_pages_stream(spark: SparkSession, pages_path: str, store: TableStore, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available at `pages_path` and return the final daily table."""
    stream = DailyPageStream(spark, store)
    query = stream.run(read_pages_stream(spark, pages_path, max_files_per_trigger), checkpoint,
                       store.scan_table("daily"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.scan_table("daily")


def ingest_pages_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page log of `folder` into a new store seeded from its tables."""
    store = TableStore(spark, scratch_path(spark, "store"), seed=folder)
    checkpoint = scratch_path(spark, "stream-checkpoint")
    source = table_path(folder, "pv_pages")
    final = ingest_pages_stream(spark, source, store, checkpoint)
    return final.select("sid", "date", *DAILY_VALUES)
