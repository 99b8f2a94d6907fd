"""From raw documents to token ids: quality, near copies, benchmark passages, personal data, encoding.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's `docs`. All but the last return the
columns of `documents`. `folder` holds the table `benchmark`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.jobs import read_table, vocabulary
from sunledger.llm.overlap import find_overlap
from sunledger.llm.personal import redact_documents
from sunledger.llm.pieces import encode_documents
from sunledger.llm.quality import judge_quality, row_key
from sunledger.llm.similar import join_similar
from sunledger.session import cut_lineage


def _listed(docs: DataFrame, rows: DataFrame, how: str, *keys: Column) -> DataFrame:
    """Rows of `docs` whose `keys` are (`left_semi`) or aren't (`left_anti`) the columns of `rows`; nulls match."""
    longest = max(map(len, docs.columns))
    names = ["_" * (longest + i) for i in range(1, len(keys) + 1)]  # names that `docs` can't have
    same = [key.eqNullSafe(F.col(name)) for key, name in zip(keys, names, strict=True)]
    return docs.join(rows.toDF(*names).distinct(), reduce(Column.__and__, same), how)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, each row by itself."""
    kept = judge_quality(docs).where("kept").select("doc_id", "row_key")
    return _listed(docs, kept, "left_semi", docs["doc_id"], row_key(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that repeat both id and text.

    Rows are told apart by a hash of id and text, so missing and shared ids do no harm. The
    row with the smallest hash stays.
    """
    key = F.xxhash64(docs["doc_id"], docs["text"])
    groups = join_similar(docs.select(key.alias("doc_id"), docs["text"]))
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return _listed(docs, kept, "left_semi", key).dropDuplicates(["doc_id", "text"])


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, each row by itself."""
    found = find_overlap(docs, read_table(spark, folder, "benchmark")).where("contaminated")
    return _listed(docs, found.select("doc_id", "text_key"), "left_anti", docs["doc_id"], F.xxhash64(docs["text"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with their number and the digests of ids and decoded text."""
    return encode_documents(docs, vocabulary(), with_ids=True).drop("decoded")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_copy),
    ("benchmark passages", drop_benchmark_texts),
    ("personal data", hide_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` in `folder`."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
