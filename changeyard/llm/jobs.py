"""Corpus jobs over a folder of tables; each takes (spark, base) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm import byte_bpe
from changeyard.llm.exact_duplicates import exact_duplicates
from changeyard.llm.infill import infill_digests, infill_examples
from changeyard.llm.licenses import scan_licenses
from changeyard.llm.metric_search import top_inner_products
from changeyard.llm.mixing import mix_sources
from changeyard.llm.near_duplicates import near_duplicates
from changeyard.llm.quality import quality_filter
from changeyard.llm.sharding import shard_documents
from changeyard.llm.word_model import score_texts, train_word_model
from changeyard.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by three quarters or more."""
    return near_duplicates(read_table(spark, base, "documents"))


def exact_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return exact_duplicates(read_table(spark, base, "documents"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in a mixture that lifts small sources."""
    return mix_sources(read_table(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Eight even shards of the documents, with copies kept together."""
    return shard_documents(read_table(spark, base, "documents"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License notices found in the documents."""
    return scan_licenses(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five largest inner products with every 50th vector."""
    vectors = read_table(spark, base, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"))


def infill(spark: SparkSession, base: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, as digests of the output and of the text restored from it."""
    return infill_digests(infill_examples(read_table(spark, base, "documents")))


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it stays."""
    return quality_filter(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document under a word model trained on six sevenths of them."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train_word_model(docs.filter(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_tokens(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text they decode to."""
    return byte_bpe.token_digests(byte_bpe.encode_texts(read_table(spark, base, "documents"), ranks(spark, tokenizers)))


def ranks(spark: SparkSession, tokenizers: str | None = None) -> dict[bytes, int]:
    """The vocabulary in folder ``tokenizers``, by default the one TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
