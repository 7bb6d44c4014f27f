"""Exact search for the vectors with the largest inner products, by M-trees.

Vectors are dealt over trees of bounded size.  A tree is stored as pages of
entries; each entry covers its subtree with a centre and a radius and knows its
distance to the centre above.  A query opens the page with the best bound first.
The triangle inequality over the stored distances rules entries out before any
new distance is computed, and the search ends when no page can hold a better
vector than the k found.

With one more coordinate, sqrt(m^2 - |x|^2) for the largest norm m of a tree, all
vectors of the tree have norm m, and the nearest vectors are those with the
largest inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.llm.common import materialize, pick

TREE_VECTORS = 8192
PAGE_ENTRIES = 256
FAN_OUT = 16
QUERY_BLOCK = 2048
SCALE = 256

PAGES = ("tree int, page int, leaf boolean, ids array<long>, vectors binary, width int, radii array<double>, "
         "to_parent array<double>, norm double")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each query the k other vectors with the largest inner products.

    Components are rounded down to multiples of 1/256 and scores are exact
    integers.  Returns query_id, rank (from 1), vec_id and score; equal scores
    rank by smaller vec_id, and a query has fewer rows if there are fewer
    candidates.  Vectors that are null or hold a null or non-finite component
    take no part, nor do rows without id.  A query is never compared with rows
    of its own id, and queries that share an id share one ranking.  Missing components of shorter vectors count as 0.
    """
    vectors = _whole(vectors, id_col, vector_col)
    trees = 1 + vectors.count() // TREE_VECTORS
    asked = _whole(queries, id_col, vector_col).distinct()
    blocks = 1 + asked.count() // QUERY_BLOCK

    def dealt(by: str, parts: int):
        return F.pmod(F.xxhash64("id", F.lit(by)), F.lit(parts)).cast("int")

    pages = materialize(vectors.withColumn("tree", dealt("tree", trees)).groupBy("tree").applyInArrow(_build, PAGES), "metric-pages")
    # Every block of queries visits every tree.
    pages = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (asked.withColumn("block", dealt("block", blocks))
             .withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))))

    def search(pages: pa.Table, asked: pa.Table) -> pa.Table:
        return _search(pages, asked, k)

    found = pages.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _whole(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Usable vectors as whole numbers: id, vector."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (pick(vectors, id=id_col, vector=vector_col).filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
            .select(F.col("id").cast("long").alias("id"),
                    F.transform("vector", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")))


def _matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Lists of whole numbers as rows, padded with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths()).astype(np.int64)
    rows = np.zeros((len(vectors), max([width, *lengths.tolist()])), np.int64)
    at = np.repeat(np.arange(len(vectors)), lengths)
    rows[at, np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.asarray(vectors.flatten())
    return rows


def _build(table: pa.Table) -> pa.Table:
    """The pages of one tree; page 0 is the root."""
    ids, rows = np.asarray(table["id"]), _matrix(table["vector"])
    norms = (rows.astype(float) ** 2).sum(axis=1)
    most = norms.max()
    points = np.column_stack([rows, np.sqrt(most - norms)])
    pages: list[dict] = []
    random = np.random.default_rng(len(ids))

    def add(members: np.ndarray, centre: np.ndarray) -> int:
        number = len(pages)
        pages.append({})
        distance = np.linalg.norm(points[members] - centre, axis=1)
        if len(members) <= PAGE_ENTRIES:
            pages[number] = dict(leaf=True, ids=ids[members], vectors=rows[members].tobytes(), radii=[],
                                 to_parent=distance)
            return number
        # No more children than full pages need: small pages cost more to open than to scan.
        centres = members[random.choice(len(members), min(FAN_OUT, -(-2 * len(members) // PAGE_ENTRIES)), replace=False)]
        nearest = np.argmin(np.stack([np.linalg.norm(points[members] - points[c], axis=1) for c in centres]), axis=0)
        groups = [members[nearest == i] for i in range(len(centres)) if (nearest == i).any()]
        if len(groups) == 1:  # equal points cannot be told apart by distance
            groups = np.array_split(members, FAN_OUT)
        middles = [points[g].mean(axis=0) for g in groups]
        radii = [np.linalg.norm(points[g] - m, axis=1).max() for g, m in zip(groups, middles)]
        children = [add(g, m) for g, m in zip(groups, middles)]
        pages[number] = dict(leaf=False, ids=children, vectors=np.stack(middles).tobytes(), radii=radii,
                             to_parent=np.linalg.norm(np.stack(middles) - centre, axis=1))
        return number

    add(np.arange(len(ids)), points.mean(axis=0))
    tree = table["tree"][0].as_py()
    return pa.Table.from_pylist([{"tree": tree, "page": i, "width": rows.shape[1], "norm": most, **p}
                                 for i, p in enumerate(pages)], schema=_page_schema())


def _page_schema() -> pa.Schema:
    return pa.schema([("tree", pa.int32()), ("page", pa.int32()), ("leaf", pa.bool_()), ("ids", pa.list_(pa.int64())),
                      ("vectors", pa.binary()), ("width", pa.int32()), ("radii", pa.list_(pa.float64())),
                      ("to_parent", pa.list_(pa.float64())), ("norm", pa.float64())])


def _search(table: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The k best vectors of one tree for each query of one block."""
    if not table.num_rows or not asked.num_rows:
        return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
    width, norm = table["width"][0].as_py(), table["norm"][0].as_py()
    queries = _matrix(asked["vector"], width)
    # Products are bounded by the lengths of both vectors; doubles hold them exactly below 2**53 and multiply faster.
    longest = (queries.astype(float) ** 2).sum(axis=1).max()
    number = np.float64 if norm * longest < 2.0 ** 104 else np.int64
    queries = queries.astype(number)
    pages = {}
    for p in table.to_pylist():
        p["ids"], p["radii"], p["to_parent"] = np.array(p["ids"]), np.array(p["radii"]), np.array(p["to_parent"])
        kind, columns = (np.int64, width) if p["leaf"] else (np.float64, width + 1)
        p["vectors"] = np.frombuffer(p["vectors"], kind).reshape(len(p["ids"]), columns)
        if p["leaf"]:
            p["vectors"] = p["vectors"].astype(number)
        pages[p["page"]] = p
    out = []
    for query_id, query in zip(asked["id"].to_pylist(), queries):
        out += [(query_id, -vec_id, score) for score, vec_id in _best(pages, query_id, query, width, norm, k)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(x, pa.int64()) for x in zip(*out)))) if out else
                    {c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})


def _best(pages: dict[int, dict], query_id: int, query: np.ndarray, width: int, norm: float, k: int) -> Iterator:
    """Best-first search: the k best (score, -id) of a tree."""
    inside = query[:width]
    point = np.append(inside, 0).astype(float)
    square = float(point @ point) + norm
    found: list[tuple[int, int]] = []
    reach = np.inf  # distance of the k-th best vector so far, and a little more for rounding
    # The root has no centre above it that the query knows, so its entries are all measured.
    queue = [(0.0, 0, None)]
    while queue:
        bound, number, to_centre = heapq.heappop(queue)
        if bound > reach:
            break
        page = pages[number]
        radii = page["radii"] if len(page["radii"]) else 0.0
        near = np.ones(len(page["ids"]), bool)
        if to_centre is not None:
            near = np.abs(to_centre - page["to_parent"]) - radii <= reach
        if page["leaf"]:
            near = np.flatnonzero(near & (page["ids"] != query_id))
            scores = page["vectors"][near] @ inside
            if len(found) == k:
                use = scores >= found[0][0]
                near, scores = near[use], scores[use]
            best = np.lexsort((page["ids"][near], -scores))[:k]
            for score, vec_id in zip(scores[best].astype(np.int64).tolist(), page["ids"][near[best]].tolist()):
                (heapq.heappush if len(found) < k else heapq.heappushpop)(found, (score, -vec_id))
            if len(found) == k:
                reach = np.sqrt(max(0.0, square - 2.0 * found[0][0])) * (1 + 1e-9) + 1e-6
        else:
            distance = np.linalg.norm(page["vectors"][near] - point, axis=1)
            bounds = np.maximum(0.0, distance - page["radii"][near])
            for b, d, child in zip(bounds.tolist(), distance.tolist(), page["ids"][near].tolist()):
                if b <= reach:
                    heapq.heappush(queue, (b, child, d))
    return found
