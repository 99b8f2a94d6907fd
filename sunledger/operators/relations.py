"""Navigation along the country -> system -> generation relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_parent(children: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                  columns: dict[str, str]) -> DataFrame:
    """Left join each child to its parent; `columns` maps parent column to output name.

    A missing parent gives NULLs, never a lost row. The join strategy is left to
    the planner (a broadcast when the parent is under the size threshold).
    """
    picked = parent.select(
        F.col(parent_key).alias("_parent_key"), *[F.col(c).alias(a) for c, a in columns.items()]
    )
    return children.join(picked, children[child_key] == picked["_parent_key"], "left").drop("_parent_key")


def attach_children(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                    fields: list[str], name: str, order: list[str]) -> DataFrame:
    """Each parent once, with a sorted list of its children (an empty list when none).

    Children are aggregated per key before the join, so the join never multiplies
    parent rows. `order` must be a prefix of `fields` to sort the struct array.
    """
    if fields[: len(order)] != order:
        raise ValueError("order columns must lead the struct fields")
    nested = (
        children.filter(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
        .withColumnRenamed(child_key, "_child_key")
    )
    element = nested.schema[name].dataType
    joined = parents.join(nested, parents[parent_key] == nested["_child_key"], "left").drop("_child_key")
    return joined.withColumn(name, F.coalesce(F.col(name), F.array().cast(element)))
