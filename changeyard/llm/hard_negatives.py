"""Hard negatives for contrastive training, by a vertical scan over columns of vectors.

Vectors are stored in blocks, one column per dimension.  For each anchor a block
is read column by column, in descending order of the anchor's components.  What
the columns still to come can add to a score lies between bounds that follow
from their smallest and largest values.  Vectors whose score can no longer
matter leave the bitmap of candidates, until few enough are left to finish
their scores exactly.

A first scan finds each anchor's positives.  Their scores set windows, and a
second scan finds the best vectors of other labels inside each window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeyard.llm.common import materialize, pick

SCALE = 256

# Vectors of a block, and anchors that visit it together.
BLOCK, ANCHORS = 16384, 2048

# Scores are finished directly once no more candidates than this are left.
FEW = 64

BLOCKS = "block int, ids array<long>, labels array<long>, width int, columns binary"
FOUND = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50,
                        most: int = 95, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """Vectors of other labels that score nearly as high as an anchor's positives.

    Components are rounded down to multiples of 1/256; a score is the exact
    inner product of the whole numbers.  An anchor's positives are the
    ``positives`` other vectors of its label with the highest scores.  For each
    of them the ``negatives`` best vectors of other labels are returned whose
    score is at least ``least`` and at most ``most`` percent of the positive's:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Equal scores rank by smaller id.  Rows without id or label,
    and vectors that are null or hold a null or non-finite component, take no
    part.  Missing components of shorter vectors count as 0.  Of rows that share an
    id, the one with the smallest label and vector counts.  Scores are exact up to 2**53.
    """
    vectors = _whole(vectors, id_col, vector_col, label_col)
    blocks = 1 + vectors.count() // BLOCK
    stored = materialize(vectors.groupBy(_dealt(blocks).alias("block")).applyInArrow(_store, BLOCKS), "vector-columns")
    anchors = materialize(_whole(anchors, id_col, vector_col, label_col), "anchors")

    everything = F.array(F.struct(F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    near = _best(_scan(stored, blocks, anchors.withColumn("windows", everything), positives, same_label=True), positives)
    near = materialize(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                                   (F.col("rank") - 1).alias("window")), "positives")

    # Window i belongs to the positive of rank i + 1.  Bounds are for 100 times a score.
    bounds = F.struct("window", (F.col("positive_score") * least).alias("low"), (F.col("positive_score") * most).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(bounds)).alias("windows"))
    windows = windows.select("id", F.transform("windows", lambda w: F.struct(w["low"], w["high"])).alias("windows"))
    hard = _best(_scan(stored, blocks, anchors.join(windows, "id"), negatives, same_label=False), negatives)
    return hard.join(near, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _whole(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable vectors as whole numbers, one per id: id, label, vector."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = pick(vectors, id=id_col, vector=vector_col, label=label_col).dropna(subset=["id", "vector", "label"]).filter(finite)
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE))
    return (used.groupBy(F.col("id").cast("long").alias("id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("row"))
            .select("id", "row.label", "row.vector"))


def _dealt(parts: int) -> Column:
    """A part for each id."""
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best of each anchor and window over all blocks, with their rank."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _scan(stored: DataFrame, blocks: int, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """Let groups of anchors visit every block; each block gives its k best vectors per anchor and window."""
    groups = 1 + anchors.count() // ANCHORS
    stored = stored.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    anchors = anchors.withColumn("group", _dealt(groups)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def visit(block: pa.Table, asked: pa.Table) -> pa.Table:
        return _visit(block, asked, k, same_label)

    return stored.groupBy("block", "group").cogroup(anchors.groupBy("block", "group")).applyInArrow(
        visit, "anchor_id long, window int, id long, score long")


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of whole numbers as columns, one per dimension, padded with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths()).astype(np.int64)
    columns = np.zeros((max([width, *lengths.tolist()]), len(lists)))
    at = np.repeat(np.arange(len(lists)), lengths)
    columns[np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths), at] = np.asarray(lists.flatten())
    return columns


def _store(block: int, table: pa.Table) -> pa.Table:
    """One block of vectors, column by column."""
    columns = _matrix(table["vector"])
    row = {"block": block[0].as_py(), "ids": table["id"].to_pylist(), "labels": table["label"].to_pylist(),
           "width": len(columns), "columns": columns.tobytes()}
    return pa.Table.from_pylist([row], schema=pa.schema([("block", pa.int32()), ("ids", pa.list_(pa.int64())),
                                                         ("labels", pa.list_(pa.int64())), ("width", pa.int32()),
                                                         ("columns", pa.binary())]))


def _visit(block: pa.Table, asked: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The k best vectors of a block for every window of each anchor."""
    out = []
    if block.num_rows and asked.num_rows:
        ids, labels = (block[c][0].values.to_numpy() for c in ("ids", "labels"))
        columns = np.frombuffer(block["columns"][0].as_buffer()).reshape(block["width"][0].as_py(), len(ids))
        # Dimensions that only the anchors or only the block have add nothing to a score.
        anchors = _matrix(asked["vector"], len(columns))[:len(columns)].T
        of = asked["label"].to_numpy()
        for label in np.unique(of):
            members = np.flatnonzero((labels == label) == same_label)
            part = np.take(columns, members, axis=1)
            ends = np.stack([part.min(axis=1, initial=np.inf), part.max(axis=1, initial=-np.inf)])
            for row in np.flatnonzero(of == label).tolist() if len(members) else []:
                windows = [(-(-w["low"] // 100), w["high"] // 100) for w in asked["windows"][row].as_py()]
                anchor = asked["id"][row].as_py()
                out += [(anchor, *found) for found in _descend(part, ends, ids[members], anchors[row], anchor, windows, k)]
    return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(list(zip(*out)) or [[]] * 4, FOUND)], schema=FOUND)


def _descend(columns: np.ndarray, ends: np.ndarray, ids: np.ndarray, anchor: np.ndarray, anchor_id: int,
             windows: list[tuple[int, int]], k: int) -> list[tuple[int, int, int]]:
    """(window, id, score) of the k best vectors in each window, reading the anchor's largest components first.

    ``ends`` holds the smallest and the largest value of each column.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    # What all columns from a place on can add at least and at most.
    adds = (ends * anchor)[:, order]
    least, most = (np.append(np.cumsum(x[::-1])[::-1], 0.0) for x in (adds.min(axis=0), adds.max(axis=0)))
    alive = ids != anchor_id
    scores = np.zeros(len(ids))
    rows, start = order, 0  # the rows of ``columns`` that hold each dimension in turn
    while start < len(order):
        # Bounds rule out little at first: look at them after half of the columns that are left.
        end = len(order) if len(ids) <= FEW else start + (len(order) - start + 1) // 2
        for place in range(start, end):
            scores += columns[rows[place]] * anchor[order[place]]
        start = end
        if start < len(order):
            alive &= _possible(scores + least[start], scores + most[start], alive, windows, k)
            left = np.flatnonzero(alive)
            if len(left) < len(ids) // 2:  # close the gaps that ruled out vectors leave
                columns, ids, scores, alive = columns[np.ix_(rows[start:], left)], ids[left], scores[left], alive[left]
                rows = np.arange(-start, len(order) - start)
    out = []
    for number, (low, high) in enumerate(windows):
        inside = np.flatnonzero(alive & (scores >= low) & (scores <= high))
        best = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
        out += [(number, i, int(s)) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
    return out


def _possible(worst: np.ndarray, best: np.ndarray, alive: np.ndarray, windows: list[tuple[int, int]], k: int) -> np.ndarray:
    """Whether a score between ``worst`` and ``best`` can be among the k best of some window."""
    out = np.zeros(len(worst), bool)
    for low, high in windows:
        sure = worst[alive & (worst >= low) & (best <= high)]
        if len(sure) >= k:
            low = max(low, np.partition(sure, len(sure) - k)[len(sure) - k])
        out |= (best >= low) & (worst <= high)
    return out
