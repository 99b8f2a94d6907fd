"""Ready-to-run jobs over the tables `documents`, `pages` and `benchmark` of a folder.

Each takes (spark, folder), works on the whole table and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm.archives import assemble, captured_pages, read_records, write_archives
from sunledger.llm.articles import extract_articles
from sunledger.llm.context_tree import score_texts
from sunledger.llm.licences import find_licences
from sunledger.llm.overlap import find_overlap
from sunledger.llm.personal import find_personal_data
from sunledger.llm.phrases import mine_phrases
from sunledger.llm.pieces import encode_documents, read_model
from sunledger.llm.quality import judge_quality
from sunledger.llm.similar import join_similar
from sunledger.llm.sites import filter_urls
from sunledger.llm.unigram import count_tokens as count_unigram_tokens
from sunledger.llm.unigram import vocabulary_scores
from sunledger.session import scratch_path
from sunledger.sources.tables import table_path

VOCABULARY = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(folder: str | None = None) -> bytes:
    """The tokenizer file, by default from the folder that TOKENIZER_DIR names."""
    return read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is for a byte model learnt from the others."""
    return score_texts(read_table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by the rules and words of their URLs."""
    return filter_urls(read_table(spark, folder, "pages"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    found = find_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.drop("hits", "text_key")


def group_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return join_similar(read_table(spark, folder, "documents"), words=3, percent=90)


def list_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return find_personal_data(read_table(spark, folder, "documents"))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text decoded from them."""
    return encode_documents(read_table(spark, folder, "documents"), vocabulary())


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared checkpoint folder and read the captures back."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return captured_pages(assemble(read_records(spark, path)))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of each document under a unigram vocabulary."""
    return count_unigram_tokens(read_table(spark, folder, "documents"), vocabulary_scores(vocabulary()))


def list_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or quote."""
    return find_licences(read_table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules of their language and source."""
    return judge_quality(read_table(spark, folder, "documents")).drop("row_key")


def list_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return mine_phrases(read_table(spark, folder, "documents"))


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_articles(read_table(spark, folder, "pages"))
