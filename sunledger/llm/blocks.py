"""Corpus-wide counts for vectorised tasks.

Texts are dealt to blocks of bounded size. Each block asks for the counts of its
distinct keys (hashes of words, shingles or n-grams), packed into one binary value
for each range of keys; the ranges are added up in parallel, and the answers go
back to the blocks. Counts thus cover all texts, while only distinct keys move and
no table of them has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """(block, doc_id, text) of `docs` with blocks of about `block_bytes`, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length(docs["text"].cast("string")))).first()[0] or 0
    blocks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // block_bytes + 1)
    return docs.select(F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(blocks)).cast("int").alias("block"),
                       docs["doc_id"].cast("bigint").alias("doc_id"),
                       docs["text"].cast("string").alias("text")), blocks


def by_range(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each range that has keys, and where its keys are, in their order; `numbers` has the range of every key."""
    order = np.argsort(numbers, kind="stable")
    found, starts = np.unique(numbers[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]), strict=True) if len(numbers) else ()


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, which compress well."""
    return np.diff(keys, prepend=np.uint64(0)).tobytes()


def unpacked(keys: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(keys, np.uint64), dtype=np.uint64)


def look_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, missing: float) -> np.ndarray:
    """The value of each wanted key, given sorted keys and their values."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.asarray(missing, values.dtype))
