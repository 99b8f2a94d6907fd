"""Watch the collector while it runs: fetches, failures and late arrivals by hour.

Between batches the stream keeps one row per clock hour and the newest fetch time so far,
however many fetches it has read. Every batch adds its counts to the last complete state
and saves the sum as a new one. A batch that is replayed after a stop starts from the same
state again, so nothing is lost or counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.session import scratch_path
from sunledger.sources.store import path_exists
from sunledger.sources.tables import table_path
from sunledger.streaming.pages_stream import read_pages_stream

COUNTS = ["fetches", "failed", "late"]
HOURS = "hour timestamp_ntz, fetches bigint, failed bigint, late bigint"
MARKS = "epoch bigint, state string, newest timestamp_ntz"
LATE = "fetch_id bigint, url string, fetched_at timestamp_ntz, newest timestamp_ntz"
STRETCH = 1 << 16


def with_newest(fetches: DataFrame, newest: object = None) -> DataFrame:
    """`fetches` with `newest`: the greatest fetched_at of all with a smaller fetch_id, those before this batch included.

    Fetches are dealt to stretches of their numbers. Each stretch starts with the greatest value before it.
    """
    dealt = fetches.withColumn("_stretch", F.floor(F.col("fetch_id") / STRETCH))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row per stretch
    starts = dealt.groupBy("_stretch").agg(F.max("fetched_at").alias("most")).select(
        "_stretch", F.greatest(F.max("most").over(before), F.lit(newest).cast("timestamp_ntz")).alias("_start"))
    earlier = Window.partitionBy("_stretch").orderBy("fetch_id").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.join(starts, "_stretch").withColumn(
        "newest", F.greatest(F.max("fetched_at").over(earlier), "_start")).drop("_stretch", "_start")


class FetchHealth:
    """Hourly counts of an arriving page log, kept in the folder `root`; `tolerance` tells when a fetch is late."""

    def __init__(self, spark: SparkSession, root: str, tolerance: str = "1 hour"):
        self.spark, self.root, self.tolerance = spark, root, tolerance

    def _marks(self) -> DataFrame:
        """One complete state for every batch."""
        if not path_exists(self.spark, f"{self.root}/marks"):
            return self.spark.createDataFrame([], MARKS)
        return self.spark.read.schema(MARKS).parquet(f"{self.root}/marks").groupBy("epoch").agg(
            F.min_by(F.struct("state", "newest"), "state").alias("s")).select("epoch", "s.*")

    def process(self, batch: DataFrame, epoch: int) -> None:
        last = self._marks().where(F.col("epoch") < epoch).orderBy(F.desc("epoch")).first()
        state = f"{self.root}/states/{uuid.uuid4().hex}"
        fetches = with_newest(batch.select("fetch_id", "url", "fetched_at", "status"), last and last.newest)
        is_late = F.coalesce(F.col("fetched_at") < F.col("newest") - F.expr(f"interval {self.tolerance}"), F.lit(False))
        # Used twice; only the columns above are kept, and a lost part is read again from the source.
        fetches = fetches.withColumn("is_late", is_late)
        fetches.where("is_late").select("fetch_id", "url", "fetched_at", "newest").write.parquet(f"{state}/late")
        hour = F.expr("fetched_at - make_dt_interval(0, 0, minute(fetched_at), extract(second from fetched_at))")
        counts = fetches.select(hour.alias("hour"), F.lit(1).alias("fetches"), (F.col("status") != 200).cast("int").alias("failed"),
                                F.col("is_late").cast("int").alias("late"))
        if last:
            counts = counts.unionByName(self.spark.read.schema(HOURS).parquet(f"{last.state}/hours"))
        counts.groupBy("hour").agg(*[F.sum(c).alias(c) for c in COUNTS]).coalesce(1).write.parquet(f"{state}/hours")
        newest = batch.agg(F.max("fetched_at").alias("newest")).select(
            F.lit(epoch).cast("bigint").alias("epoch"), F.lit(state).alias("state"),
            F.greatest("newest", F.lit(last and last.newest).cast("timestamp_ntz")).alias("newest"))
        newest.write.mode("append").parquet(f"{self.root}/marks")

    def hours(self) -> DataFrame:
        """The counts after the last complete batch."""
        last = self._marks().orderBy(F.desc("epoch")).first()
        return self.spark.read.schema(HOURS).parquet(f"{last.state}/hours") if last else self.spark.createDataFrame([], HOURS)

    def late_fetches(self) -> DataFrame:
        """Every late fetch, with the newest fetch time that was known when it came."""
        states = [f"{r.state}/late" for r in self._marks().select("state").collect()]  # one path for each batch
        return self.spark.read.schema(LATE).parquet(*states) if states else self.spark.createDataFrame([], LATE)

    def run(self, source: DataFrame, checkpoint: str):
        """Read everything that has arrived; a later call with the same checkpoint goes on from there."""
        return source.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()


def _watched(spark: SparkSession, folder: str) -> FetchHealth:
    health = FetchHealth(spark, scratch_path(spark, "fetch-health"))
    query = health.run(read_pages_stream(spark, table_path(folder, "pv_pages")), scratch_path(spark, "stream-checkpoint"))
    query.awaitTermination()
    return health


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of the page log of `folder`, read as a stream."""
    return _watched(spark, folder).hours()


def late_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Every late fetch of the page log of `folder`, read as a stream, with the newest fetch time known when it came."""
    return _watched(spark, folder).late_fetches()
