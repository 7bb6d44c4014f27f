import tempfile

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_the_right_rows_when_scans_split_differently(spark, monkeypatch):
    """The labels and the final selection name the same rows, however many tasks read the table."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                   F.lit("en").alias("lang"), F.lit("s").alias("source"))
    docs.repartition(12, "doc_id").write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{folder}/labels.parquet")
    setting = "spark.sql.files.minPartitionNum"

    def odd_ids(rows, labels, id_col):
        """Keeps documents with odd ids; later scans get one task instead of twelve."""
        spark.conf.set(setting, "12")
        kept = rows.select(F.col(id_col).alias("doc_id"), (F.col("doc_id") % 2 == 1).alias("kept")).collect()
        spark.conf.set(setting, "1")
        return spark.createDataFrame(kept, "doc_id long, kept boolean")

    monkeypatch.setattr(corpus_pipeline, "quality_filter", odd_ids)
    try:
        found = corpus_pipeline.keep_good_texts(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(r.doc_id for r in found) == list(range(1, 400, 2))


def test_tokens_keep_the_order_of_the_mixture(spark, monkeypatch):
    """Two sources of made-up texts, one four times the other: both appear in their shares from the start."""
    monkeypatch.setattr(corpus_pipeline, "BLOCK", 100)
    monkeypatch.setattr(corpus_pipeline, "ranks", lambda spark: {bytes([i]): i for i in range(256)})
    small = F.col("id") % 5 == 0
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lpad(F.col("id").cast("string"), 19, "x").alias("text"),
                                    F.when(small, "small").otherwise("large").alias("source"),
                                    F.col("id").alias(corpus_pipeline.ROW))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    corpus_pipeline.order_by_mixture(spark, docs, folder).repartition(7).write.parquet(f"{folder}/mixed")
    found = corpus_pipeline.to_tokens(spark, spark.read.parquet(f"{folder}/mixed"), folder).collect()
    assert len({r.position for r in found}) == len(found) == 1000
    sources = [r.source for r in sorted(found, key=lambda r: r.position)]
    # Weights are roots of the volumes, so the small source gets a third until it is used up.
    assert all(abs(sources[:n].count("small") - n / 3) <= 10 for n in range(0, 500, 50))
