"""Prepares a training corpus from the documents table, stage by stage.

Poor texts go first, then exact and near duplicates; what is left is put in the
order of the source mixture and turned into token ids.  Every stage reads the
table that the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.llm.byte_bpe import encode_texts
from changeyard.llm.common import materialize
from changeyard.llm.exact_duplicates import exact_duplicates
from changeyard.llm.jobs import ranks
from changeyard.llm.mixing import mix_sources
from changeyard.llm.near_duplicates import near_duplicates
from changeyard.llm.quality import quality_filter
from changeyard.session import new_workspace
from changeyard.sources.tables import read_table

# The number of each row, since ids may be missing or repeated.  The first stage
# stores it with the rows: two scans of a table may split and so number it differently.
ROW = "_stage_row"

# Volume that a source fills in each slot of the mixture.
BLOCK = 1 << 20

# Whole texts are wide rows, so the encoder is handed few at a time.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ENCODED_TOGETHER = 1000


def _only(docs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The rows of ``docs`` whose number is in ``column`` of ``rows``."""
    return docs.join(rows.select(F.col(column).alias(ROW)), ROW, "left_semi").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the documents and drop those that a model of trusted text finds too surprising."""
    docs = materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    labels = docs.select("doc_id", ROW).join(labels, "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    return _only(docs, quality_filter(docs, labels, id_col=ROW).filter("kept"), "doc_id")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    rows = docs.withColumn("_id", F.struct("doc_id", ROW))
    return _only(docs, exact_duplicates(rows, id_col="_id").filter("kept"), f"doc_id.{ROW}")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _only(docs, near_duplicates(docs, id_col=ROW).filter("doc_id = component_id"), "doc_id")


def order_by_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents their position in the order in which training should read them.

    Files are not read back in the order written, so the position stays with the document.
    """
    position = F.col("slot") * BLOCK + F.col("offset") % BLOCK
    places = mix_sources(docs, block_size=BLOCK, id_col=ROW).select(F.col("doc_id").alias(ROW), position.alias("position"))
    return docs.drop("position").join(places, ROW).orderBy("position")


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, the text they decode to, and its source and position in the mixture."""
    usual = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(ENCODED_TOGETHER))
    try:
        encoded = materialize(encode_texts(docs, ranks(spark), keep=("source", "position")), "tokens")
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return encoded.select("doc_id", "source", "position", F.size("ids").alias("n_tokens"), "ids",
                          F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixture", order_by_mixture),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored.

    Reading the result by ``position`` gives the mixture.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_workspace(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
