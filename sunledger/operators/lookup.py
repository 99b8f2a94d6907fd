"""Filters, key lookups, name resolution and batch validation over stored tables."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comparison names accepted by `filter_compare`, as in Python's operator module.
COMPARISONS = {
    "eq": operator.eq,
    "ne": operator.ne,
    "lt": operator.lt,
    "le": operator.le,
    "gt": operator.gt,
    "ge": operator.ge,
}


def _column(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise ValueError(f"unknown column {name!r}; table has {df.columns}")
    return F.col(name)


def filter_equal(df: DataFrame, **equals) -> DataFrame:
    """Rows where every named column equals its value; a None value means IS NULL.

    No arguments keep every row. The predicates are plain column comparisons, so
    they reach the Parquet scan as pushed filters.
    """
    preds = []
    for name, value in equals.items():
        c = _column(df, name)
        preds.append(c.isNull() if value is None else c == F.lit(value))
    return df.filter(reduce(lambda a, b: a & b, preds)) if preds else df


def filter_compare(df: DataFrame, column: str, **ops) -> DataFrame:
    """Rows where `column` satisfies every comparison (eq, ne, lt, le, gt, ge), ANDed.

    eq=None and ne=None test IS NULL and IS NOT NULL; an unknown name is an error.
    """
    c = _column(df, column)
    preds = []
    for name, value in ops.items():
        if name not in COMPARISONS:
            raise ValueError(f"unknown comparison {name!r}; use one of {sorted(COMPARISONS)}")
        if value is None:
            if name not in ("eq", "ne"):
                raise ValueError(f"{name}=None is not a comparison")
            preds.append(c.isNull() if name == "eq" else c.isNotNull())
        else:
            preds.append(COMPARISONS[name](c, F.lit(value)))
    return df.filter(reduce(lambda a, b: a & b, preds)) if preds else df


def lookup_by_pk(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose pk is in `keys` (a one-column `pk` frame); repeats and NULLs match once or never."""
    return df.join(keys.select("pk").filter(F.col("pk").isNotNull()), "pk", "left_semi")


def resolve_names(requests: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Resolve (request_id, target, name) rows to site keys by exact name.

    `targets` maps a target name ('country', 'system') to a table with sid, name
    and optionally id. status is 'ok' (one match), 'missing' or 'ambiguous'.
    """
    per_name = None
    for target, table in targets.items():
        key = F.coalesce(F.col("sid"), F.col("id")) if "id" in table.columns else F.col("sid")
        counted = (
            table.filter(F.col("name").isNotNull())
            .groupBy("name")
            .agg(F.count("*").alias("matches"), F.min(key).alias("_key"))
            .withColumn("target", F.lit(target))
        )
        per_name = counted if per_name is None else per_name.unionByName(counted)
    joined = requests.join(per_name, ["target", "name"], "left")
    matches = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    status = F.when(matches == 1, "ok").when(matches == 0, "missing").otherwise("ambiguous")
    return joined.select(
        "request_id",
        "target",
        "name",
        status.alias("status"),
        F.when(matches == 1, F.col("_key")).cast("bigint").alias("sid"),
        matches.alias("matches"),
    )


def validate_rows(batch: DataFrame, parent: DataFrame, required: list[str],
                  key: str = "sid") -> DataFrame:
    """The batch with `reason` (first failing check, else NULL) and `accepted`.

    Checks in order: missing key, NULL in a required column, no parent row.
    """
    parents = parent.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_parent", F.lit(True))
    joined = batch.join(parents, key, "left")
    missing_required = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required], F.lit(False))
    reason = (
        F.when(F.col(key).isNull(), F.lit("missing_sid"))
        .when(missing_required, F.lit("missing_required"))
        .when(F.col("_parent").isNull(), F.lit("no_parent"))
    )
    return joined.withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull()
    ).drop("_parent")
