"""Fill-in-the-middle examples: texts cut in three blocks that change places around sentinels.

The sentinels are inserted in front of the prefix, the middle and the suffix in
one buffer.  Two neighbouring blocks then change places inside that buffer by
three reversals.  The same rotation the other way round restores the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard.llm.common import pick

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

# Share of texts that are rearranged, and of those the share that starts with the suffix.
RATE, SUFFIX_FIRST = 50, 80

# Bytes that are exchanged at a time, and bytes of text that one result batch holds.
STEP = 1 << 16
BATCH_BYTES = 16 << 20

# Result columns, and the types of those that follow the id.
NAMES = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
TYPES = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def infill_examples(docs: DataFrame, seed: int = 42, rate: int = RATE, suffix_first: int = SUFFIX_FIRST,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One fill-in-the-middle example per row: doc_id, n, form, prefix_chars, middle_chars, output.

    A token is a word with the white space before it, or white space at the
    end; ``n`` counts them.  Cuts fall between tokens and depend on ``seed`` and
    the id alone, so repeated rows give the same example.  ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: the text as it
    is, for the share of texts outside ``rate``, empty texts and texts that
    contain a sentinel.  A null text counts as empty.  Rows without id are cut
    as if their id was the empty text.  Lengths are in characters and null for
    plain texts.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, "text"):
            rows = [_example(_bytes(text), doc_id, seed, rate, suffix_first)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows), TYPES)], NAMES)

    texts = pick(docs, doc_id=id_col, text=text_col)
    return (texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(examples, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")))


def restore_texts(examples: DataFrame) -> DataFrame:
    """The text that each ``output`` of the given ``form`` was made from: the columns given and ``restored``."""
    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches, "output"):
            texts = [bytes(_restore(_bytes(output), form)) for output, form in zip(batch["output"], batch["form"].to_pylist())]
            yield batch.append_column("restored", pa.array(texts, pa.binary()))

    schema = T.StructType([*examples.schema.fields, T.StructField("restored", T.BinaryType())])
    return examples.mapInArrow(restored, schema).withColumn("restored", F.col("restored").cast("string"))


def infill_digests(examples: DataFrame) -> DataFrame:
    """Examples with digests of their output and of the restored text in place of the texts."""
    return restore_texts(examples).select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                                          F.sha2("output", 256).alias("output_sha256"),
                                          F.sha2("restored", 256).alias("restored_sha256"))


def _small(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES of text, so that results stay small too."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def _bytes(text: pa.Scalar) -> memoryview:
    """The bytes of a text without a copy; none for a null."""
    return memoryview(text.as_buffer() if text.is_valid else b"")


def _example(text: memoryview, doc_id: int | None, seed: int, rate: int, suffix_first: int) -> tuple:
    """Token count, form, lengths of prefix and middle, and the output for one text."""
    data = np.frombuffer(text, np.uint8)
    space = _SPACE[data]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1 if len(data) else np.zeros(0, np.int64)
    if len(data) and space[-1]:
        ends = np.append(ends, len(data))
    n = len(ends)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, chosen, order = (int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12))
    whole = bytes(text)
    if not whole or chosen % 100 >= rate or any(s in whole for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, whole
    low, high = sorted((first % (n + 1), second % (n + 1)))
    cuts = [int(ends[i - 1]) if i else 0 for i in (low, high)]
    form = "spm" if order % 100 < suffix_first else "psm"
    return n, form, _characters(data[:cuts[0]]), _characters(data[cuts[0]:cuts[1]]), bytes(_arrange(whole, cuts, form))


def _characters(data: np.ndarray) -> int:
    """Number of code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _arrange(text: bytes, cuts: list[int], form: str) -> bytearray:
    """The text with sentinels, its blocks in the order of ``form``."""
    out = bytearray(text)
    for at, sentinel in ((cuts[1], SUFFIX), (cuts[0], MIDDLE), (0, PREFIX)):
        out[at:at] = sentinel
    middle, suffix = cuts[0] + len(PREFIX), cuts[1] + len(PREFIX) + len(MIDDLE)
    # The suffix moves in front of the middle, or in front of both.
    _exchange(out, middle if form == "psm" else 0, suffix, len(out))
    return out


def _restore(output: memoryview, form: str) -> bytearray:
    """The text behind an output.  A sentinel occurs once, since texts that contain one stay plain."""
    out = bytearray(output)
    if form == "plain":
        return out
    if form == "psm":
        _exchange(out, out.index(SUFFIX), out.index(MIDDLE), len(out))
    else:
        _exchange(out, 0, out.index(PREFIX), len(out))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = out.index(sentinel)
        del out[at:at + len(sentinel)]
    return out


def _exchange(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let the blocks [start, cut) and [cut, end) change places: each is reversed, then both together."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        _reverse(np.frombuffer(buffer, np.uint8)[a:b])


def _reverse(block: np.ndarray) -> None:
    """Reverse a block in place, a step from both ends at a time."""
    left, right = 0, len(block)
    while right - left > 1:
        step = min(STEP, (right - left) // 2)
        kept = block[left:left + step].copy()
        block[left:left + step] = block[right - step:right][::-1]
        block[right - step:right] = kept[::-1]
        left, right = left + step, right - step
