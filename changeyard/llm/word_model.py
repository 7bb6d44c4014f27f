"""Log probabilities of texts under a word model kept in compact tries.

A trie of two levels holds the words and, below each word, the words seen in
front of it.  Levels are monotone sequences in Elias-Fano form: the words by
their hashes, pointers to the first entry below each word, and the entries.  An
entry is coded relative to its word's range, so its cost does not depend on the
size of the vocabulary.  Entries carry smoothed probabilities in one byte each.
Levels are flat buffers that are searched where they lie, in a received table or
in a mapped file.

The probability of word w after word v is

    (n(v, w) + STRENGTH p(w)) / (n(v) + STRENGTH),   p(w) = (n(w) + 1) / (N + V + 1)

with counts n, N words in all and V different ones.  It sums to 1 over all words
and an unknown one.  Numerator and denominator depend on the counts of different
words, so a text's logarithms are added up where each word's counts are: texts
move once, as packed counts, and the model is never gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.common import materialize, pick
from changeyard.llm.monotone import Monotone, pack
from changeyard.llm.shingles import _words as hash_words
from changeyard.llm.shingles import mix, text_runs

# Weight of the single words against the pairs, in occurrences of the word in front.
STRENGTH = 1000

# Tokens that are counted together before they move, and the most texts they may come from.
RUN_TOKENS, RUN_TEXTS = 3 << 19, 1 << 16

# Training tokens for one trie.
TRIE_TOKENS = 4 << 20

# Words that make up more than this share of a trie's tokens are dealt over all tries by the word in front.
SPREAD = 1 / 16

# The end of a text, also taken for the word in front of its first one.
END = np.uint64(0x5851F42D4C957F2D)

# Bits kept of the word in front, and bits of its code for every entry of a range.
FRONT_BITS, CODE_BITS = 40, 32

PIECE = 4 << 20

RUNS = ("run long, trie int, words binary, sizes binary, fronts binary, counts binary, texts binary, ids array<long>, "
        "lengths binary")
TRIES = ("trie int, words binary, words_upper binary, counts binary, pointers binary, pointers_upper binary, "
         "entries binary, entries_upper binary, values binary, step double")
SUMS = "run long, seen long, texts binary, known binary, base binary, score binary, ids array<long>, lengths binary"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


@dataclass
class WordModel:
    """Tries by number, totals over the training tokens, and the words that are dealt over all tries."""

    tries: DataFrame
    parts: int
    n_tokens: int
    n_words: int
    spread: np.ndarray
    spread_counts: np.ndarray


def train_word_model(texts: DataFrame, text_col: str = "text") -> WordModel:
    """Count single words and pairs of all ``texts``.

    A-Z are lower-cased, words are runs of characters other than ASCII white
    space, and every text ends with an end token.  Null texts count as empty.
    """
    texts = pick(texts, text=text_col)
    words = materialize(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    n_words, n_tokens = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = 1 + n_tokens // TRIE_TOKENS
    # At most 1 / SPREAD words for each trie can be this frequent.
    frequent = words.filter(F.col("n") > TRIE_TOKENS * SPREAD).collect()
    spread = np.array([r["word"] for r in frequent], np.int64).view(np.uint64)
    order = np.argsort(spread)
    model = WordModel(None, parts, n_tokens, n_words, spread[order], np.array([r["n"] for r in frequent], np.int64)[order])

    def build(number: tuple, runs: pa.Table) -> pa.Table:
        return _build(number[0].as_py(), runs, model.spread, model.spread_counts, n_tokens + n_words + 1)

    packed = texts.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(_packer(model, with_texts=False), RUNS)
    model.tries = materialize(packed.groupBy("trie").applyInArrow(build, TRIES), "word-tries")
    return model


def score_texts(docs: DataFrame, model: WordModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text: doc_id, n_tokens, n_known, base_score, score.

    ``n_known`` counts tokens that occur in the training texts.  ``base_score``
    is the score by single words alone.  Null and empty texts consist of the end
    token.  There is one row per row of ``docs``, repeated ones included.

    Tries answer for whole runs of texts.  A task that is repeated after a loss
    must therefore read its rows in the same order, as it does from a table;
    otherwise this raises an error.
    """
    docs = pick(docs, doc_id=id_col, text=text_col).select(F.col("doc_id").cast("long"), "text")
    total, spread, spread_counts = model.n_tokens + model.n_words + 1, model.spread, model.spread_counts

    def score(tries: pa.Table, runs: pa.Table) -> pa.Table:
        return _score(tries, runs, spread, spread_counts, total)

    def merge(parts: pa.Table) -> pa.Table:
        return _merge(parts, total)

    packed = docs.mapInArrow(_packer(model, with_texts=True), RUNS)
    parts = model.tries.groupBy("trie").cogroup(packed.groupBy("trie")).applyInArrow(score, SUMS)
    return parts.groupBy("run").applyInArrow(merge, SCORES)


# Counting


def _hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and their number per text.  A long text is hashed in pieces that end at white space."""
    if len(starts) > 2 or len(data) <= PIECE:
        return hash_words(data, starts)
    spaces = np.flatnonzero((data == 0x20) | (data >= 0x09) & (data <= 0x0D))
    near = np.searchsorted(spaces, np.arange(PIECE, len(data), PIECE))
    cuts = np.unique(np.concatenate([[0], spaces[near[near < len(spaces)]], [len(data)]]))
    words = np.concatenate([hash_words(data[a:b], np.array([0, b - a]))[0] for a, b in zip(cuts, cuts[1:])])
    return words, np.array([len(words)])


def _token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, list[pa.RecordBatch]]]:
    """Tokens of many texts, their number per text, and the rows the texts come from."""
    tokens, sizes, rows, count, texts = [], [], [], 0, 0
    for batch in batches:
        for row, end, data, starts in text_runs(batch["text"]):
            for first in range(row, end, RUN_TEXTS):
                last = min(end, first + RUN_TEXTS)
                a, b = starts[first - row], starts[last - row]
                if texts + last - first > RUN_TEXTS or count >= RUN_TOKENS:
                    yield np.concatenate(tokens), np.concatenate(sizes), rows
                    tokens, sizes, rows, count, texts = [], [], [], 0, 0
                words, per_text = _hashes(data[a:b], starts[first - row:last - row + 1] - a)
                tokens.append(np.insert(words, np.cumsum(per_text), END))
                sizes.append(per_text + 1)
                rows.append(batch.slice(first, last - first).drop_columns(["text"]))
                count, texts = count + len(tokens[-1]), texts + last - first
    if texts:
        yield np.concatenate(tokens), np.concatenate(sizes), rows


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words and their counts."""
    for tokens, _, _ in _token_runs(batches):
        words, n = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _packer(model: WordModel, with_texts: bool):
    """A function that counts pairs of words and sends each trie its part in one row per run of texts.

    ``with_texts`` adds which texts the pairs occur in.
    """
    parts, spread = np.uint64(model.parts), model.spread

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, sizes, rows in _token_runs(batches):
            fronts = mix(np.concatenate([[END], tokens[:-1]])) >> np.uint64(64 - FRONT_BITS)
            # The number of a run follows from its content, so that a repeated task sends the same.
            ids = pa.chunked_array([r["doc_id"] for r in rows]).combine_chunks()
            known = hashlib.blake2b(np.asarray(ids.fill_null(0)).tobytes(), digest_size=8)
            known.update(tokens.tobytes())
            head = [int.from_bytes(known.digest(), "little", signed=True)]
            words, word = np.unique(tokens, return_inverse=True)
            keys = word.astype(np.uint64) << np.uint64(FRONT_BITS) | fronts
            if with_texts:
                order = np.argsort(keys)
                keys = keys[order]
                texts = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)[order]
            else:
                keys.sort()
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            counts = np.diff(np.append(first, len(keys)))
            keys = keys[first]
            word, fronts = (keys >> np.uint64(FRONT_BITS)).astype(np.int64), keys & np.uint64((1 << FRONT_BITS) - 1)
            trie = np.where(np.isin(words, spread)[word], fronts % parts, (words % parts)[word]).astype(np.int64)
            order = np.argsort(trie, kind="stable")
            if with_texts:
                texts = texts[np.argsort(np.repeat(trie, counts), kind="stable")]
            trie, word, fronts, counts = trie[order], word[order], fronts[order], counts[order]
            cuts = np.flatnonzero(np.append(True, trie[1:] != trie[:-1])).tolist() + [len(trie)]
            ends = np.append(0, np.cumsum(counts))
            for a, b in zip(cuts, cuts[1:]):
                starts = np.flatnonzero(np.append(True, word[a + 1:b] != word[a:b - 1]))
                row = [*head, int(trie[a]), words[word[a:b][starts]].tobytes(), np.diff(np.append(starts, b - a)).astype("<u4").tobytes(),
                       fronts[a:b].view(np.uint8).reshape(-1, 8)[:, :FRONT_BITS // 8].tobytes(), counts[a:b].astype("<u4").tobytes()]
                # One part of each run tells which texts it is about.
                told = with_texts and a == 0
                row += [texts[ends[a]:ends[b]].tobytes() if with_texts else b"", ids if told else None,
                        sizes.astype("<u4").tobytes() if told else None]
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, RUN_TYPES)], RUN_NAMES)

    return packed


RUN_NAMES = ["run", "trie", "words", "sizes", "fronts", "counts", "texts", "ids", "lengths"]
RUN_TYPES = [pa.int64(), pa.int32(), *[pa.binary()] * 5, pa.list_(pa.int64()), pa.binary()]


def _unpack(runs: pa.Table, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, pairs per word, words in front, counts, and the text of each occurrence."""
    words, sizes, fronts, counts, texts = (runs[c][row].as_buffer() for c in RUN_NAMES[2:7])
    narrow = np.frombuffer(fronts, np.uint8).reshape(-1, FRONT_BITS // 8)
    wide = np.zeros((len(narrow), 8), np.uint8)
    wide[:, :narrow.shape[1]] = narrow
    return (np.frombuffer(words, np.uint64), np.frombuffer(sizes, "<u4"), wide.view(np.uint64)[:, 0],
            np.frombuffer(counts, "<u4"), np.frombuffer(texts, "<u2"))


# Tries


def _codes(fronts: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Words in front as codes relative to a range of entries: its start, then their share of its size."""
    share = fronts * size.astype(np.uint64) >> np.uint64(FRONT_BITS - CODE_BITS)
    return (start.astype(np.uint64) << np.uint64(CODE_BITS)) + share


def _build(number: int, runs: pa.Table, spread: np.ndarray, spread_counts: np.ndarray, total: int) -> pa.Table:
    """One trie from the counts of all runs."""
    parts = [_unpack(runs, row) for row in range(runs.num_rows)]
    words, of = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
    keys = np.repeat(of.astype(np.uint64), np.concatenate([p[1] for p in parts])) << np.uint64(FRONT_BITS)
    keys |= np.concatenate([p[2] for p in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([p[3] for p in parts])[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, counts = keys[first], np.add.reduceat(counts, first)
    word, fronts = (keys >> np.uint64(FRONT_BITS)).astype(np.int64), keys & np.uint64((1 << FRONT_BITS) - 1)
    single = _spread_counts(words, np.bincount(word, counts).astype(np.int64), spread, spread_counts)
    sizes = np.bincount(word)
    pointers = np.append(0, np.cumsum(sizes))
    values = np.log10(counts + STRENGTH * (single[word] + 1) / total)
    step = max(float(values.max()), 1e-9) / 255
    levels = [pack(words), pack(pointers.astype(np.uint64)), pack(_codes(fronts, pointers[word], sizes[word]))]
    row = [number, *levels[0], single.tobytes(), *levels[1], *levels[2], np.rint(values / step).astype(np.uint8).tobytes(), step]
    types = [pa.int32(), *[pa.binary()] * 8, pa.float64()]
    return pa.Table.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=[f.split()[0] for f in TRIES.split(", ")])


def _spread_counts(words: np.ndarray, counts: np.ndarray, spread: np.ndarray, spread_counts: np.ndarray) -> np.ndarray:
    """Counts of words, where those dealt over all tries take their total."""
    if len(spread):
        at = np.minimum(np.searchsorted(spread, words), len(spread) - 1)
        counts = np.where(spread[at] == words, spread_counts[at], counts)
    return counts


def _score(tries: pa.Table, runs: pa.Table, spread: np.ndarray, spread_counts: np.ndarray, total: int) -> pa.Table:
    """What the words of one trie add to each text."""
    buffers = {c: tries[c][0].as_buffer() for c in tries.column_names[1:9]} if tries.num_rows else None
    if buffers:
        vocabulary, entries = Monotone(buffers["words"], buffers["words_upper"]), Monotone(buffers["entries"], buffers["entries_upper"])
        pointers = Monotone(buffers["pointers"], buffers["pointers_upper"]).values().astype(np.int64)
        stored, values = np.frombuffer(buffers["counts"], np.int64), np.frombuffer(buffers["values"], np.uint8)
        step = tries["step"][0].as_py()
    out = []
    for row in range(runs.num_rows):
        words, sizes, fronts, counts, texts = _unpack(runs, row)
        single = np.zeros(len(words), np.int64)
        if buffers:
            at, found = vocabulary.successors(words)
            single[found] = stored[at[found]]
        single = _spread_counts(words, single, spread, spread_counts)
        parts = np.repeat(np.log10(STRENGTH * (single + 1) / total), sizes)
        if buffers:
            # Look for each word in front within the range of its word.
            pair = np.flatnonzero(np.repeat(found, sizes))
            word = np.repeat(at, sizes)[pair]
            start, size = pointers[word], pointers[word + 1] - pointers[word]
            place, equal = entries.successors(_codes(fronts[pair], start, size))
            parts[pair[equal]] = values[place[equal]] * step
        parts -= np.repeat(np.log10(single + STRENGTH), sizes)
        used, text = np.unique(texts, return_inverse=True)
        known, base, score = (np.bincount(text, np.repeat(x, counts)) for x in (
            np.repeat(single > 0, sizes), np.repeat(np.log10(single + 1), sizes), parts))
        out.append([runs["run"][row], len(texts), used.tobytes(), known.astype("<u4").tobytes(), base.tobytes(),
                    score.astype("<f4").tobytes(), runs["ids"][row], runs["lengths"][row]])
    return pa.Table.from_arrays([pa.array([r if not isinstance(r, pa.Scalar) else r.as_py() for r in c], t)
                                 for c, t in zip(zip(*out) if out else [[]] * 8, SUM_TYPES)], names=SUM_NAMES)


SUM_NAMES = [f.split()[0] for f in SUMS.split(", ")]
SUM_TYPES = [pa.int64(), pa.int64(), *[pa.binary()] * 4, pa.list_(pa.int64()), pa.binary()]


def _merge(parts: pa.Table, total: int) -> pa.Table:
    """Scores of the texts of one run from what all tries added."""
    told = np.flatnonzero(np.asarray(parts["lengths"].is_valid())).tolist()
    lengths = np.frombuffer(parts["lengths"][told[0]].as_buffer(), "<u4").astype(np.int64) if told else np.zeros(0, np.int64)
    # Equal runs share a number and were added up.
    copies = len(told)
    if sum(parts["seen"].to_pylist()) != copies * int(lengths.sum()):
        raise RuntimeError("a repeated task read its texts in another order; score a stored table instead")
    known, base, score = np.zeros((3, len(lengths)))
    for row in range(parts.num_rows):
        texts, *adds = (parts[c][row].as_buffer() for c in ("texts", "known", "base", "score"))
        texts = np.frombuffer(texts, "<u2")
        for to, add, kind in zip((known, base, score), adds, ("<u4", "<f8", "<f4")):
            to[texts] += np.frombuffer(add, kind)
    columns = [parts["ids"][told[0]].values, lengths, np.rint(known / copies).astype(np.int64),
               base / copies - lengths * np.log10(total), score / copies]
    names = [f.split()[0] for f in SCORES.split(", ")]
    return pa.concat_tables([pa.Table.from_arrays([pa.array(c) for c in columns], names=names)] * copies)
