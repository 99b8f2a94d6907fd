"""Names within a few edits of each other, found without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.html import trim_unicode


def folded(name: Column) -> Column:
    """A name as it is compared: without outer white space, in lower case."""
    return F.lower(trim_unicode(name))


def within_edits(asked: DataFrame, stored: DataFrame, by: str, edits: int = 2) -> DataFrame:
    """(by, asked, stored, distance) of all names at most `edits` insertions, deletions or replacements apart.

    Both sides have `by` and distinct names `name`. A stored name is cut into `edits` + 1
    parts. Fewer edits than parts leave one part intact, which the other name then holds at
    most `edits` places away; so names are compared only if they share such a part.
    Each name has few parts, however long it is.
    """
    parts = edits + 1
    # Part i of a name with n characters starts after floor(i * n / parts) of them.
    piece = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part")
    index = stored.select(by, F.col("name").alias("stored"), F.char_length("name").alias("n"), piece).select(
        by, "stored", "n", "part", F.expr(
            f"substring(stored, int(part * n div {parts}) + 1, int((part + 1) * n div {parts} - part * n div {parts}))"
        ).alias("text"))
    around = F.explode(F.sequence(F.lit(-edits), F.lit(edits)))
    probes = asked.select(by, F.col("name").alias("asked"), around.alias("longer")).select(
        by, "asked", (F.char_length("asked") + F.col("longer")).alias("n"), piece).where("n >= 0").select(
        "*", around.alias("shift")).selectExpr(
        "*", f"int(part * n div {parts}) + shift as start",
        f"int((part + 1) * n div {parts} - part * n div {parts}) as size").where(
        "start >= 0 and start + size <= char_length(asked)").select(
        by, "asked", "n", "part", F.expr("substring(asked, start + 1, size)").alias("text")).distinct()
    distance = F.levenshtein("asked", "stored", edits)
    return probes.join(index, [by, "n", "part", "text"]).select(by, "asked", "stored").distinct().withColumn(
        "distance", distance).where("distance >= 0")


def suggest_names(requests: DataFrame, targets: dict[str, DataFrame], edits: int = 2) -> DataFrame:
    """The record that each request (request_id, target, name) most likely means.

    `targets` maps a target's name to its table with sid and name. status is 'ok' if one record
    is nearest, 'ambiguous' if several are equally near and 'missing' if none is within `edits`.
    """
    records = None
    for target, table in targets.items():
        part = table.where("name is not null").select(F.lit(target).alias("target"), folded(F.col("name")).alias("folded"),
                                                      F.struct("name", "sid").alias("record"))
        records = part if records is None else records.unionByName(part)
    stored = records.groupBy("target", "folded").agg(F.count(F.lit(1)).alias("records"), F.min("record").alias("record"))
    asked = requests.select("request_id", "target", "name", folded(F.col("name")).alias("asked"))
    pairs = within_edits(asked.where("asked is not null").select("target", F.col("asked").alias("name")).distinct(),
                         stored.select("target", F.col("folded").alias("name")), "target", edits)
    near = pairs.join(stored, (pairs["target"] == stored["target"]) & (pairs["stored"] == stored["folded"])).select(
        pairs["target"], "asked", "distance", "records", "record")
    nearest = near.groupBy("target", "asked", "distance").agg(
        F.sum("records").alias("records"), F.min("record").alias("record")).groupBy("target", "asked").agg(
        F.sum("records").alias("candidates"), F.min(F.struct("distance", "records", "record")).alias("best"))
    single = F.col("best.records") == 1
    return asked.join(nearest, ["target", "asked"], "left").select(
        "request_id", "target", "name",
        F.when(single, "ok").when(F.col("best").isNotNull(), "ambiguous").otherwise("missing").alias("status"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"), F.col("best.distance").alias("distance"),
        F.when(single, F.col("best.record.name")).alias("suggestion"), F.when(single, F.col("best.record.sid")).alias("sid"))
