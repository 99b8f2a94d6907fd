"""Set-based merges into stored tables: upserts, column patches, get-or-create and keys.

New rows get surrogate keys `pk = greatest stored pk + rank`, the rank taken in
merge-key order. Ranking is distributed: rows are range-partitioned on the key,
each partition is numbered locally, and per-partition counts (one small row
per partition) give each partition its offset. No window ever runs over all
rows in one task, and the keys do not depend on how the input was split.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.session import cut_lineage


def max_pk(df: DataFrame) -> int:
    """Greatest pk of a table, 0 when empty (a single scalar reaches the driver)."""
    value = df.agg(F.max("pk")).first()[0]
    return int(value) if value is not None else 0


def rank_in_key_order(keys: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """`keys` with a 1-based `_rank` by ascending `order`, computed without a global window."""
    spark = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = cut_lineage(
        keys.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    )
    # One row per range partition: the size of this table is bounded by n.
    counts = parted.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    return (
        parted.join(F.broadcast(offsets), "_part")
        .withColumn("_rank", F.col("_offset") + F.row_number().over(local))
        .drop("_part", "_offset")
    )


def assign_new_pks(new_rows: DataFrame, order: list[str], base: int) -> DataFrame:
    """Give rows `pk = base + rank` in `order`; the order columns must be unique."""
    ranked = rank_in_key_order(new_rows, order)
    return ranked.withColumn("pk", (F.lit(base) + F.col("_rank")).cast("bigint")).drop("_rank")


def latest_per_key(batch: DataFrame, keys: list[str], values: list[str],
                   seq: list[str] | None = None) -> DataFrame:
    """One row per key: the values of the row with the greatest `seq` (arrival order).

    A `max_by` aggregate, so repeated keys are combined map-side before the shuffle.
    """
    seq = seq or ["fetched_at", "page_no", "row_pos"]
    return batch.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*seq)).alias("_w")
    ).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: list[str], values: list[str],
                  seq: list[str] | None = None, above: int | None = None) -> DataFrame:
    """Insert or replace `values` on `keys`; the latest batch row per key wins.

    Stored rows of a batch key keep their pk and take the winner's values, NULLs
    included ('updated'); other stored rows are 'kept'; batch keys not stored are
    'created' with new pks in key order. Nothing is deleted. New pks lie above the
    greatest of `target`, or above `above` where `target` is only a part of the table.
    """
    winners = cut_lineage(latest_per_key(batch, keys, values, seq).withColumn("_hit", F.lit(True)))
    cols = target.columns
    joined = target.join(winners.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values], "_hit"),
                         keys, "left")
    existing = joined.select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
            for c in cols
        ],
        F.when(F.col("_hit"), F.lit("updated")).otherwise(F.lit("kept")).alias("action"),
    )
    fresh = winners.join(target.select(*keys).distinct(), keys, "left_anti").drop("_hit")
    created = assign_new_pks(fresh, keys, max_pk(target) if above is None else above).withColumn(
        "action", F.lit("created"))
    return existing.unionByName(created.select(*cols, "action"))


def patch_columns(target: DataFrame, patches: dict[str, tuple[DataFrame, list[str]]],
                  key: str = "sid", optional: dict[str, list[str]] | None = None,
                  required: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Partial updates: each patch replaces only the columns it supplies.

    `patches` maps a patch name to (rows with `key` and a `fetched_at` order
    column, columns supplied). A supplied column overwrites the stored value even
    when NULL; `optional[name]` lists columns of a patch where NULL means absent.
    A key not stored becomes a new row (other columns NULL) when every `required`
    column is non-NULL, otherwise it is rejected.

    Returns (result with `action`, rejected keys with `reason`).
    """
    optional = optional or {}
    required = required or []
    union = None
    for name, (rows, cols) in patches.items():
        order = [c for c in ("fetched_at", "page_no", "row_pos") if c in rows.columns]
        latest = latest_per_key(rows, [key], cols, order) if order else rows.select(key, *cols)
        packed = latest.select(key, F.struct(*cols).alias(f"_p_{name}"))
        union = packed if union is None else union.unionByName(packed, allowMissingColumns=True)
    patch = union.groupBy(key).agg(*[F.max(f"_p_{n}").alias(f"_p_{n}") for n in patches])
    patch = cut_lineage(patch)

    def patched(c: str, current: Column) -> Column:
        out = current
        for name, (_, cols) in patches.items():
            if c in cols:
                present = F.col(f"_p_{name}").isNotNull()
                if c in optional.get(name, []):
                    present = present & F.col(f"_p_{name}.{c}").isNotNull()
                out = F.when(present, F.col(f"_p_{name}.{c}")).otherwise(out)
        return out

    any_patch = None
    for name in patches:
        p = F.col(f"_p_{name}").isNotNull()
        any_patch = p if any_patch is None else (any_patch | p)

    cols = target.columns
    existing = target.join(patch, key, "left").select(
        *[patched(c, F.col(c)).alias(c) if c not in ("pk", key) else F.col(c) for c in cols],
        F.when(any_patch, F.lit("updated")).otherwise(F.lit("kept")).alias("action"),
    )
    fresh = patch.join(target.select(key).distinct(), key, "left_anti")
    fresh = fresh.select(
        key, *[patched(c, F.lit(None).cast(target.schema[c].dataType)).alias(c)
               for c in cols if c not in ("pk", key)]
    )
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    fresh = cut_lineage(fresh.withColumn("_ok", ok))
    rejected = fresh.filter(~F.col("_ok")).drop("_ok").withColumn("reason", F.lit("no_parent"))
    created = assign_new_pks(fresh.filter(F.col("_ok")).drop("_ok"), [key], max_pk(target))
    result = existing.unionByName(created.withColumn("action", F.lit("created")).select(*cols, "action"))
    return result, rejected


def _same(other: DataFrame, keys: list[str]) -> tuple[DataFrame, Column]:
    """The other side's keys under names of their own, and the condition that all are equal or both NULL."""
    named = other.select(*[F.col(k).alias(f"_same_{k}") for k in keys])
    return named, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_same_{k}")) for k in keys])


def append_versions(target: DataFrame, batch: DataFrame) -> DataFrame:
    """All stored rows, and each distinct batch record that no stored row equals in every column but pk.

    NULLs are equal. `created` marks the added rows; nothing is updated, so a corrected
    value stands beside the earlier one, and a second run adds nothing.
    """
    columns = [c for c in target.columns if c != "pk"]
    fresh = batch.select(*columns).distinct().join(*_same(target, columns), "left_anti")
    created = assign_new_pks(fresh, columns, max_pk(target)).withColumn("created", F.lit(True))
    return target.withColumn("created", F.lit(False)).unionByName(created)


def get_or_create(target: DataFrame, wanted: DataFrame, keys: list[str],
                  defaults: list[str]) -> DataFrame:
    """The stored row for every distinct wanted key, inserting missing ones.

    Defaults fill inserted rows only; NULL keys are equal, all columns but pk may be
    keys, and a key stored more than once is an error.
    """
    want = wanted.select(*keys, *defaults).distinct()
    if defaults:
        want = want.groupBy(*keys).agg(*[F.min(d).alias(d) for d in defaults])

    stored = target.join(*_same(want, keys), "left_semi")
    repeated = stored.groupBy(*keys).count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise ValueError(f"several stored rows share a key of {keys}")
    found = stored.select(*target.columns, F.lit(False).alias("created"))
    fresh = want.join(*_same(target, keys), "left_anti")
    created = assign_new_pks(fresh, keys, max_pk(target)).withColumn("created", F.lit(True))
    return found.unionByName(created.select(*target.columns, "created"))


def assign_surrogate_keys(existing: DataFrame, discovered: DataFrame, key: str = "sid") -> DataFrame:
    """(key, pk, is_new): stored keys keep their smallest pk; new keys get pks above the maximum."""
    kept = existing.groupBy(key).agg(F.min("pk").alias("pk")).select(key, "pk", F.lit(False).alias("is_new"))
    fresh = discovered.select(key).filter(F.col(key).isNotNull()).distinct().join(
        existing.select(key), key, "left_anti"
    )
    created = assign_new_pks(fresh, [key], max_pk(existing)).withColumn("is_new", F.lit(True))
    return kept.unionByName(created.select(key, "pk", "is_new"))


def dedupe_by_key(df: DataFrame, keys: list[str], order: str = "pk") -> DataFrame:
    """One row per key (NULLs equal): the row with the greatest `order`, plus `duplicates`."""
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.col(order)).alias("_w"),
        (F.count(F.lit(1)) - 1).alias("duplicates"),
    ).select(*[F.col(c) if c in keys else F.col(f"_w.{c}").alias(c) for c in df.columns], "duplicates")
