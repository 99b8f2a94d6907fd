"""Input tables of a page-log folder: one Parquet dataset per table, read with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sunledger.schemas import SOURCES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table `name` (e.g. 'pv_pages') from `folder` with its declared schema."""
    if name not in SOURCES:
        raise ValueError(f"unknown input table {name!r}")
    return spark.read.schema(SOURCES[name]).parquet(table_path(folder, name))


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, "pv_pages")
