"""A quality filter: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over runs of four
characters, trained on trusted text.  Every character counts as itself, so the
model grows with the text, and it stays in tables that Spark joins.  Texts are
scored in batches: a batch asks for each of its different runs once.  A text is
rejected when its perplexity exceeds nearly all trusted texts of its language.
Half of the trusted texts train the model and the other half, which the model
has not seen, sets the thresholds.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.llm.common import bit_table, bucketed, materialize, pick
from changeyard.llm.shingles import mix, text_runs

ORDER = 4

# Bits of a character's code point, and the number of code points.
CHARACTER_BITS = 21
CHARACTERS = 0x110000

# Bytes of text that are scored together.
BATCH_BYTES = 8 << 20

# Zstandard level of stored texts: they then take about three fifths of the room that Snappy needs.
TEXT_COMPRESSION = 6

# Share of trusted texts of a language that stays below its threshold.
QUANTILE = 0.998

TABLE_BITS = 22


def quality_filter(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Score every text and decide whether it stays: one row per row of ``docs``.

    ``labels(doc_id, quality)`` names trusted texts with quality 1; a text with
    contradicting labels is not trusted.  Returns doc_id, lang, perplexity (per
    character), threshold and kept.  Null and empty texts have no perplexity
    and stay.  Rows without language form a language of their own; a language
    without trusted texts takes the threshold of all languages together.
    Without any trusted text everything stays.
    """
    docs = pick(docs, doc_id=id_col, text=text_col, lang=lang_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    trusted = materialize(pick(labels, doc_id="doc_id", quality="quality").filter("doc_id IS NOT NULL")
                          .groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
                          .select("doc_id"), "trusted")
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    model = train_model(trusted_texts(docs, trusted.filter(seen)))
    scores = _score(docs, model)

    known = scores.join(trusted.filter(~seen), "doc_id", "left_semi").filter("perplexity IS NOT NULL")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)).alias("threshold")
    by_lang = known.groupBy(F.col("lang").alias("of")).agg(limit)
    overall = known.agg(limit).first()[0]
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    return (scores.join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select("doc_id", "lang", "perplexity", threshold.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept")))


def trusted_texts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The texts of trusted ids.  Others are mostly left out before the join moves any text."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bit_table(trusted, "doc_id", TABLE_BITS)))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            yield batch.filter(pa.array(flags[ids & (len(flags) - 1)]))

    some = docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(likely, "doc_id long, text string")
    return some.join(trusted, "doc_id", "left_semi").select("text")


# Training


def train_model(texts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Kneser-Ney probabilities for runs of 1, 2, ... ORDER characters.

    A run is a ``context`` (its characters but the last, packed into a number)
    and a last ``char``.  For each size there are two tables: ``p`` of each run
    that occurs, and the ``weight`` that each context gives to shorter runs.
    """
    counts = texts.mapInArrow(_count_runs, "context long, char long, n long")
    by_size = {ORDER: materialize(counts.groupBy("context", "char").agg(F.sum("n").alias("n")), "run-counts")}
    for size in range(ORDER - 1, 0, -1):
        # Shorter runs count the different characters seen before them.
        by_size[size] = (by_size[size + 1].groupBy(_last(size - 1).alias("context"), "char")
                         .agg(F.count(F.lit(1)).alias("n")))
    model: list[tuple[DataFrame, DataFrame]] = []
    for size in range(1, ORDER + 1):
        runs = _discounted(by_size[size])
        contexts = materialize(runs.groupBy("context").agg(F.sum("n").alias("total"), F.sum("discount").alias("freed")),
                               "run-contexts")
        runs = runs.join(contexts, "context")
        if model:
            lower = model[-1][0].withColumnRenamed("context", "shorter")
            runs = runs.withColumn("shorter", _last(size - 2)).join(lower, ["shorter", "char"])
        else:
            runs = runs.withColumn("p", F.lit(1 / CHARACTERS))
        p = (F.col("n") - F.col("discount") + F.col("freed") * F.col("p")) / F.col("total")
        model.append((materialize(runs.select("context", "char", p.alias("p")), "run-probabilities"),
                      contexts.select("context", (F.col("freed") / F.col("total")).alias("weight"))))
    return model


def _last(characters: int) -> Column:
    """The last characters of each context."""
    return F.col("context").bitwiseAND(F.lit((1 << CHARACTER_BITS * characters) - 1))


def _discounted(runs: DataFrame) -> DataFrame:
    """Add each run's context and its discount, which depends on its count."""
    n1, n2, n3, n4 = (max(1, x or 0) for x in runs.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())
    share = n1 / (n1 + 2 * n2)
    one, two, more = (max(0.05, i - (i + 1) * share * after / here)
                      for i, here, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    return runs.select("context", "char", "n", discount.alias("discount"))


def _runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The run that ends at each character, as context and character, and where texts start among them.

    A text begins after line ends.
    """
    lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(lead)
    first = data[at].astype(np.int64)
    chars = first.copy()
    for length, least, end in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0x100)):
        wide = np.flatnonzero((first >= least) & (first < end))
        code = first[wide] & 0x7F >> length
        for i in range(1, length):
            code = code << 6 | data[np.minimum(at[wide] + i, len(data) - 1)] & 0x3F
        chars[wide] = code
    starts = np.searchsorted(at, starts)
    place = np.arange(len(chars)) - np.repeat(starts[:-1], np.diff(starts))
    context = np.zeros(len(chars), np.int64)
    for back in range(1, ORDER):
        earlier = np.full(len(chars), ord("\n"), np.int64)
        earlier[back:] = np.where(place[back:] >= back, chars[:-back], ord("\n"))
        context |= earlier << CHARACTER_BITS * (back - 1)
    return context, chars, starts


def _keys(context: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """One 64-bit key per run."""
    return mix(mix(context.view(np.uint64)) + chars.view(np.uint64))


def _different_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context, character and count of each different run in ``texts``."""
    parts = [(np.zeros(0, np.int64),) * 3]
    for _, _, data, starts in text_runs(texts):
        context, chars, _ = _runs(data, starts)
        _, at, n = np.unique(_keys(context, chars), return_index=True, return_counts=True)
        parts.append((context[at], chars[at], n))
    context, chars, n = map(np.concatenate, zip(*parts))
    _, at, of = np.unique(_keys(context, chars), return_index=True, return_inverse=True)
    return context[at], chars[at], np.bincount(of, n, len(at)).astype(np.int64)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all runs of a batch."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _different_runs(batch["text"])], ["context", "char", "n"])


# Scoring


def _batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack texts that are scored together into one row, with the different runs in them."""
    codec = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", TEXT_COMPRESSION))
    for rows in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        parts = max(1, round(int(size[-1]) / BATCH_BYTES)) if len(size) else 0
        cuts = [0, *(np.searchsorted(size, size[-1] * np.arange(1, parts) // parts) + 1).tolist(), len(size)] if parts else []
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                part = rows.slice(start, end - start)
                context, chars, _ = _different_runs(part["text"])
                order = np.lexsort((chars, context))  # neighbours are alike, so they take less room
                packed = pa.BufferOutputStream()
                with pa.ipc.new_stream(packed, part.schema, options=codec) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([secrets.randbits(62)]), pa.array([packed.getvalue().to_pybytes()], pa.binary()),
                     pa.array([context[order]], pa.list_(pa.int64())), pa.array([chars[order]], pa.list_(pa.int64()))],
                    ["batch", "rows", "contexts", "chars"])


def _surprise(runs: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Negative log2 probability of each of the different ``runs``: context, char, bits."""
    runs = runs.withColumn("p", F.lit(1 / CHARACTERS))
    for size, (found, weights) in enumerate(model, 1):
        found = found.select(F.col("context").alias("shorter"), "char", F.col("p").alias("known"))
        weights = weights.withColumnRenamed("context", "shorter")
        runs = (runs.withColumn("shorter", _last(size - 1)).join(found, ["shorter", "char"], "left")
                .join(weights, "shorter", "left")
                .select("context", "char", F.coalesce("known", F.coalesce("weight", F.lit(1.0)) * F.col("p")).alias("p")))
    return runs.select("context", "char", (-F.log2("p")).cast("float").alias("bits"))


def _score(docs: DataFrame, model: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Perplexity of every text: doc_id, lang, perplexity.

    The texts are stored once, packed, and stay where they are; only what is known
    about their runs moves.
    """
    with bucketed(docs.select("doc_id", "lang", "text").mapInArrow(
            _batched, "batch long, rows binary, contexts array<long>, chars array<long>"), "batch", "text-batches") as texts:
        run = F.posexplode(F.arrays_zip(F.col("contexts").alias("context"), F.col("chars").alias("char"))).alias("place", "run")
        wanted = texts.select(F.col("batch").alias("of"), run).select("of", "place", "run.context", "run.char")
        known = (wanted.join(_surprise(wanted.select("context", "char").distinct(), model), ["context", "char"])
                 .select("of", "place", "bits"))

        def score(packed: pa.Table, runs: pa.Table) -> pa.Table:
            keys = _keys(*(packed[name].combine_chunks().flatten().to_numpy() for name in ("contexts", "chars")))
            bits = np.zeros(len(keys), np.float32)
            bits[runs["place"].to_numpy()] = runs["bits"].to_numpy()
            order = np.argsort(keys)
            keys, bits = keys[order], bits[order]
            rows = pa.ipc.open_stream(packed["rows"][0].as_buffer()).read_all()
            mean = np.full(rows.num_rows, np.nan)
            for row, end, data, starts in text_runs(rows["text"]):
                context, chars, starts = _runs(data, starts)
                found = bits[np.searchsorted(keys, _keys(context, chars))]
                total = np.concatenate([[0], np.cumsum(found, dtype=np.float64)])
                lengths = np.diff(starts)
                mean[row:end] = np.where(lengths > 0, (total[starts[1:]] - total[starts[:-1]]) / np.maximum(lengths, 1), np.nan)
            return pa.table({"doc_id": rows["doc_id"], "lang": rows["lang"], "perplexity": pa.array(2 ** mean, from_pandas=True)})

        return materialize(texts.select("batch", "rows", "contexts", "chars").groupBy("batch").cogroup(known.groupBy("of"))
                           .applyInArrow(score, "doc_id long, lang string, perplexity double"), "perplexities")
