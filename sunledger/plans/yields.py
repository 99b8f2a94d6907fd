"""Expected yield per kW of systems without a history, from their location and specifications."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.merge import dedupe_by_key
from sunledger.session import cut_lineage

FOLDS = 5
HASHED = 256  # size of the model, whatever the number of systems
SHRINKAGE = 5.0  # a property's effect is pulled towards zero as if by so many average systems


def _properties(systems: DataFrame) -> DataFrame:
    """pk, sid and the properties as labels of bands, so that their effects need not be straight lines."""
    def band(column: str, width: float):
        return F.coalesce(F.floor(F.col(column) / width).cast("string"), F.lit("none"))

    def label(column: str):
        return F.coalesce(F.upper(F.trim(column)), F.lit("none"))

    return systems.select(
        "pk", "sid", band("tilt", 5).alias("tilt"), label("orientation").alias("orientation"),
        label("shading").alias("shading"), band("latitude", 10).alias("latitude"), band("longitude", 30).alias("longitude"),
        F.coalesce(F.floor(F.log2(F.when(F.col("size") > 0, F.col("size")))).cast("string"), F.lit("none")).alias("size"))


def estimate_yields(systems: DataFrame, daily: DataFrame) -> DataFrame:
    """pk, sid, actual_yield (mean daily kWh per kW, NULL without readings) and predicted_yield of every system row.

    Systems are dealt to five groups by sid. Each group is predicted by a linear model
    fitted to the other groups, so no reading has a part in its own system's
    prediction. Missing specifications are a label of their own. predicted_yield is NULL
    only if the other groups have no readings at all.
    """
    facts = dedupe_by_key(daily.select("pk", "sid", "date", "efficiency_kwh_per_kw"), ["sid", "date"])
    actual = facts.groupBy("sid").agg(F.avg("efficiency_kwh_per_kw").cast("double").alias("actual_yield"))
    names = ["tilt", "orientation", "shading", "latitude", "longitude", "size"]
    rows = _properties(systems).join(actual, "sid", "left").withColumn(
        "fold", F.pmod(F.xxhash64("sid"), F.lit(FOLDS)).cast("int"))
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=HASHED)
    rows = cut_lineage(hasher.transform(rows).select("pk", "sid", "fold", "actual_yield", "features"))
    known = dedupe_by_key(rows.where("actual_yield is not null"), ["sid"])
    counts = {r.fold: r["count"] for r in known.groupBy("fold").count().collect()}
    parts = []
    for fold in range(FOLDS):
        others, part = sum(counts.values()) - counts.get(fold, 0), rows.where(F.col("fold") == fold)
        if others:
            model = LinearRegression(labelCol="actual_yield", predictionCol="predicted_yield", solver="normal",
                                     regParam=SHRINKAGE / others, standardization=False)
            part = model.fit(known.where(F.col("fold") != fold)).transform(part)
        else:
            part = part.withColumn("predicted_yield", F.lit(None).cast("double"))
        parts.append(part.select("pk", "sid", "actual_yield", "predicted_yield"))
    return reduce(DataFrame.unionAll, parts)
