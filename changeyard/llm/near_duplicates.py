"""Near-duplicate texts: an exact Jaccard join of word-shingle sets.

Two texts link when their shingle sets share at least three quarters of their
union.  The join finds every such pair without comparing all pairs:

1. Sets of similar size fall into a common size band.  A band cuts the universe
   of shingles into segments by hash.
2. Linked sets of sizes m and n differ in at most (m + n) / 7 shingles, so of
   any more segments than that one is equal in both.  Each text indexes just
   enough non-empty segments for its largest possible partner.
3. Cost decides which shingles count: those seen in many texts would fill a few
   segments with unrelated texts and are left out first.  A text with too few
   others indexes its full set as well, in a second index of such texts only,
   and there its empty segments too if it still has too few.
4. Pairs that meet in a segment are dropped if their sizes or parity sketches
   rule out a link, and verified on their full sets otherwise.  Sets are dealt
   into blocks, and the pairs of two blocks are verified together, so a set
   travels once for each block that it meets and not for each pair.

Texts with equal sets are handled as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.llm.common import bit_table, materialize, pick
from changeyard.llm.components import connected_components
from changeyard.llm.shingles import mix, shingle_sets

# A shingle counts as frequent when batches that hold it in at least
# BATCH_REPEATS texts report FREQUENT texts in total.
BATCH_REPEATS = 2
FREQUENT = 24

# Flags of the frequent shingles and of the texts with candidates: 2**22 bits each.
TABLE_BITS = 22

# Signatures grouped in one task at a time.
PART_SIGNATURES = 1_000_000

# Sets in one block of the verification.
BLOCK_SETS = 4000

SEGMENTS_PER_SHINGLE = 2.2
LEAST_SEGMENTS = 16
BANDS = 3 ** np.arange(33, dtype=np.int64)  # band j holds sizes from 3**j to below 4 * 3**j

# Bits of the parity sketches: one for all sets, and a wide one for large sets,
# which differ in so many shingles that they would fill the first.
PARITY_BITS = 2048
WIDE_BITS = 16384
WIDE_FROM = 2048

# Words of 64 bits in the short sketches that are compared first.
FOLDED_WORDS = 4


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group near-duplicate texts: one row per row of ``docs``.

    Returns doc_id, n_shingles (size of the text's set of distinct shingles),
    component_id (the smallest doc_id reachable over links) and n_links (how
    many other distinct sets the text's set is linked with).
    Null, empty and blank texts have size 0 and stay alone.  A row without id
    takes part and gets the component of its group, null if nothing there has
    an id.  An empty table gives an empty result.
    """
    docs = pick(docs, doc_id=id_col, text=text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = "doc_id long, size long, key long, frequent boolean, parity array<long>, wide array<long>"
    profile = materialize(docs.mapInArrow(_profile, schema), "profiles")
    texts = profile.filter("not frequent")
    frequent = (profile.filter("frequent").groupBy("key").agg(F.sum("size").alias("texts"))
                .filter(F.col("texts") >= FREQUENT))
    total = texts.agg(F.sum("size")).first()[0] or 0
    members = _segments(docs, bit_table(frequent, "key", TABLE_BITS), 1 + total // (2 * PART_SIGNATURES))
    sketches = materialize(
        texts.select(F.col("key").alias("owner"), "size", "parity", "wide")
        .join(members.select("owner").distinct(), "owner", "left_semi").dropDuplicates(["owner"]), "sketches")

    links = _verified(_possible_pairs(members, sketches), docs)
    return _label(texts, links)


def _label(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Give every text the smallest id of its component."""
    classes = texts.filter("size > 0").groupBy("key").agg(F.min("doc_id").alias("least"))
    ends = links.select(F.col("a").alias("key")).union(links.select(F.col("b").alias("key")))
    degree = ends.groupBy("key").agg(F.count(F.lit(1)).alias("n_links"))
    roots = connected_components(links).withColumnRenamed("node", "key")
    classes = (classes.join(roots, "key", "left").join(degree, "key", "left")
               .withColumn("root", F.coalesce("root", "key")))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "root").select("key", "component_id", "n_links")
    return (texts.join(classes, "key", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


# Sets and their keys


def _set_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(0xA5A5)))])
    ends = np.cumsum(counts)
    return mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and key of every text's set, and the shingles that repeat across a batch."""
    for batch in batches:
        sizes, keys, seen = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        parity, wide = [], []
        for _, hashes, counts in shingle_sets(batch["text"]):
            parity += _parities(hashes, counts, PARITY_BITS)
            wide += _parities(hashes, counts, WIDE_BITS, WIDE_FROM)
            sizes.append(counts)
            keys.append(_set_keys(hashes, counts))
            seen.append(hashes)
        hashes = np.sort(np.concatenate(seen))
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
        repeats = np.diff(np.append(first, len(hashes)))
        often = repeats >= BATCH_REPEATS
        yield _table(doc_id=batch["doc_id"], size=np.concatenate(sizes), key=np.concatenate(keys),
                     frequent=np.zeros(batch.num_rows, bool), parity=pa.array(parity, pa.list_(pa.int64())),
                     wide=pa.array(wide, pa.list_(pa.int64())))
        yield _table(doc_id=pa.nulls(int(often.sum()), pa.int64()), size=repeats[often],
                     key=hashes[first[often]].view(np.int64), frequent=np.ones(int(often.sum()), bool),
                     **{name: pa.nulls(int(often.sum()), pa.list_(pa.int64())) for name in ("parity", "wide")})


def _parities(hashes: np.ndarray, counts: np.ndarray, bits: int, least: int = 0) -> list[np.ndarray | None]:
    """For each set of ``least`` shingles or more, which of ``bits`` places get an odd number of them.

    Two sketches differ in no more places than their sets differ in shingles.
    """
    places = (hashes & np.uint64(bits - 1)).astype(np.int64)
    ends = np.cumsum(counts).tolist()
    return [np.packbits(np.bincount(places[a:b], minlength=bits) & 1).view(np.int64) if b - a >= least else None
            for a, b in zip([0, *ends], ends)]


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


# Segments


def _bands(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bands of each set and how many segments it must index: (rows, band, needed).

    A pair meets in the band of its smaller set.  A set is indexed in its own
    band, and in the one below if a smaller partner can be there.
    """
    band = np.searchsorted(BANDS, sizes, side="right") - 1
    own = np.flatnonzero(sizes > 0)
    yield own, band[own], (sizes[own] + 4 * sizes[own] // 3) // 7 + 1
    below = np.flatnonzero((band > 0) & (3 * sizes < 4 * BANDS[np.maximum(band, 0)]))
    yield below, band[below] - 1, 2 * sizes[below] // 7 + 1


def _signatures(hashes: np.ndarray, owner: np.ndarray, band: np.ndarray, needed: np.ndarray, tier: int,
                empty: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the first ``needed`` non-empty segments of each set.

    ``owner`` is the set of each shingle, counted from 0.  Returns signatures,
    their sets, and which sets had enough segments.  With ``empty``, sets that
    have too few index their empty segments as well.
    """
    segments = np.maximum(LEAST_SEGMENTS, np.ceil(SEGMENTS_PER_SHINGLE * BANDS[band])).astype(np.int64)
    first = np.cumsum(segments) - segments
    total = int(segments.sum())
    place = ((hashes >> np.uint64(32)) * segments[owner].astype(np.uint64)) >> np.uint64(32)
    slot = first[owner] + place.astype(np.int64)
    # Sums of 32-bit halves are exact in doubles.
    low = np.bincount(slot, (hashes & np.uint64(0xFFFFFFFF)).astype(float), total).astype(np.uint64)
    high = np.bincount(slot, (hashes >> np.uint64(32)).astype(float), total).astype(np.uint64)
    filled = np.bincount(slot, minlength=total) > 0
    sets = np.repeat(np.arange(len(band)), segments)
    rank = np.cumsum(filled)
    before = np.concatenate([[0], rank])[first]
    enough = np.concatenate([[0], rank])[first + segments] - before >= needed
    chosen = filled & (rank - before[sets] <= needed[sets])
    if empty:
        chosen |= ~enough[sets]
    at = np.flatnonzero(chosen)
    of = sets[at]
    salt = ((at - first[of]) * 128 + band[of] * 2 + tier).astype(np.uint64)
    return mix(low[at] + (high[at] << np.uint64(32)) + mix(salt)), of, enough


def _index(hashes: np.ndarray, counts: np.ndarray, flags: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Signatures of a run of sets: (tier, signatures, set of each)."""
    owner = np.repeat(np.arange(len(counts)), counts)
    rare = ~flags[(hashes & np.uint64(len(flags) - 1)).astype(np.int64)]
    for rows, band, needed in _bands(counts):
        if not len(rows):
            continue
        number = np.full(len(counts), -1)
        number[rows] = np.arange(len(rows))
        inside = number[owner] >= 0
        use = inside & rare
        found, of, enough = _signatures(hashes[use], number[owner[use]], band, needed, tier=0)
        yield 0, found, rows[of]
        rows, band, needed = rows[~enough], band[~enough], needed[~enough]
        if len(rows):
            number[:] = -1
            number[rows] = np.arange(len(rows))
            inside = number[owner] >= 0
            found, of, _ = _signatures(hashes[inside], number[owner[inside]], band, needed, tier=1, empty=True)
            yield 1, found, rows[of]


def _segments(docs: DataFrame, flags: np.ndarray, parts: int) -> DataFrame:
    """Buckets of sets that share a segment: (bucket, owner), each once.

    Signatures travel packed, one row per batch and part, and are grouped part
    by part.  Segments of frequent shingles can be shared by any number of
    texts; they are dealt by text and batch instead and grouped by Spark.  A
    batch indexes equal sets once, so copies of a text never fill one part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(flags))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            part, signature, owner = [], [], []
            seen, salt = np.zeros(0, np.int64), None
            for _, hashes, counts in shingle_sets(batch["text"]):
                keys = _set_keys(hashes, counts)
                new = np.zeros(len(keys), bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= ~np.isin(keys, seen)
                hashes, counts, keys = hashes[np.repeat(new, counts)], counts[new], keys[new]
                seen = np.concatenate([seen, keys])
                if salt is None:
                    salt = np.bitwise_xor.reduce(mix(keys.view(np.uint64) + np.uint64(batch.num_rows)))
                for tier, found, of in _index(hashes, counts, known):
                    by = mix(keys[of].view(np.uint64) ^ salt) if tier else found
                    at = (by % np.uint64(parts)).astype(np.int64)
                    part.append(-1 - at if tier else at)
                    signature.append(found)
                    owner.append(keys[of])
            if part:
                yield _packed(np.concatenate(part), np.concatenate(signature), np.concatenate(owner))

    rows = docs.select("text").mapInArrow(packed, "part long, signatures binary, owners binary, runs binary")
    members = rows.groupBy("part").applyInArrow(_shared_segments, "bucket long, owner long")
    return materialize(members.distinct(), "segments")


def _packed(part: np.ndarray, signature: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """One row per part; an owner is stored once for its run of signatures."""
    order = np.lexsort((owner, part))
    part, signature, owner = part[order], signature[order], owner[order]
    new_part = np.concatenate([[True], part[1:] != part[:-1]])
    run = np.flatnonzero(new_part | np.concatenate([[True], owner[1:] != owner[:-1]]))
    lengths = np.diff(np.append(run, len(part))).astype(np.uint32)
    cut = np.flatnonzero(new_part)
    runs_cut = np.searchsorted(run, cut)

    def blobs(values: np.ndarray, at: np.ndarray) -> list[bytes]:
        return [values[a:b].tobytes() for a, b in zip(at.tolist(), [*at[1:].tolist(), len(values)])]

    return _table(part=part[cut], signatures=pa.array(blobs(signature, cut), pa.binary()),
                  owners=pa.array(blobs(owner[run], runs_cut), pa.binary()),
                  runs=pa.array(blobs(lengths, runs_cut), pa.binary()))


def _shared_segments(table: pa.Table) -> pa.Table:
    """Sets that share a signature within one part; equal groups of sets once."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[name]])

    signature = column("signatures", np.uint64)
    owner = np.repeat(column("owners", np.int64), column("runs", np.uint32))
    if table["part"][0].as_py() < 0:
        return pa.table({"bucket": signature.view(np.int64), "owner": owner})
    order = np.argsort(signature)
    signature, owner = signature[order], owner[order]
    same = signature[1:] == signature[:-1]
    repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    signature, owner = signature[repeated], owner[repeated]
    order = np.lexsort((owner, signature))
    signature, owner = signature[order], owner[order]
    once = np.ones(len(owner), bool)
    once[1:] = (signature[1:] != signature[:-1]) | (owner[1:] != owner[:-1])
    signature, owner = signature[once], owner[once]
    if not len(owner):
        return pa.table({"bucket": owner, "owner": owner})
    start = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
    lengths = np.diff(np.append(start, len(owner)))
    group = mix(np.add.reduceat(mix(owner.view(np.uint64)), start))
    _, first = np.unique(group, return_index=True)
    keep = np.zeros(len(start), bool)
    keep[first] = True
    keep = np.repeat(keep & (lengths > 1), lengths)
    return pa.table({"bucket": np.repeat(group, lengths)[keep].view(np.int64), "owner": owner[keep]})


# Verification


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The full shingle sets of the owners in ``wanted``, each once."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bit_table(wanted, "owner", TABLE_BITS)))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            seen: set[int] = set()
            for _, hashes, counts in shingle_sets(batch["text"]):
                keys = _set_keys(hashes, counts)
                ends = np.cumsum(counts)
                rows = []
                for i in np.flatnonzero(flags[keys & (len(flags) - 1)] & (counts > 0)).tolist():
                    if int(keys[i]) not in seen:
                        seen.add(int(keys[i]))
                        rows.append(i)
                sets = [hashes[ends[i] - counts[i]:ends[i]].view(np.int64) for i in rows]
                yield _table(owner=keys[rows], shingles=pa.array(sets, pa.list_(pa.int64())))

    found = docs.select("text").mapInArrow(chosen, "owner long, shingles array<long>")
    return found.join(wanted, "owner", "left_semi").dropDuplicates(["owner"])


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets share at least 3/4 of their union."""
    pairs = materialize(pairs, "near-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("owner")).distinct()
    sets = materialize(_full_sets(docs, wanted), "shingle-sets")
    blocks = F.lit(1 + sets.count() // BLOCK_SETS)
    pairs = pairs.withColumn("x", F.pmod("a", blocks)).withColumn("y", F.pmod("b", blocks))
    needed = pairs.select(F.col("x").alias("one"), F.col("y").alias("two"), F.explode(F.array("a", "b")).alias("owner")).distinct()
    met = needed.join(sets, "owner")
    return materialize(pairs.groupBy("x", "y").cogroup(met.groupBy("one", "two")).applyInArrow(_linked, "a long, b long"),
                       "near-links")


def _linked(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The linked ones among ``pairs``, whose sets are all in ``sets``."""
    owners = sets["owner"].to_numpy()
    shingles = sets["shingles"].combine_chunks()
    flat, sizes = shingles.flatten().to_numpy(), shingles.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(owners)
    a, b = (order[np.searchsorted(owners, pairs[c].to_numpy(), sorter=order)] for c in ("a", "b"))
    by_a = np.argsort(a, kind="stable")
    cuts = np.flatnonzero(np.diff(a[by_a], prepend=-1)).tolist()
    linked = np.zeros(len(a), bool)
    for start, end in zip(cuts, [*cuts[1:], len(a)]):
        one = a[by_a[start]]
        own = np.sort(flat[starts[one]:starts[one] + sizes[one]])
        for at in by_a[start:end].tolist():
            other = flat[starts[b[at]]:starts[b[at]] + sizes[b[at]]]
            both = np.count_nonzero(own[np.minimum(np.searchsorted(own, other), len(own) - 1)] == other)
            linked[at] = 100 * both >= 75 * (len(own) + len(other) - both)
    return pairs.select(["a", "b"]).filter(pa.array(linked))


def _apart(sketch: str, words: int) -> Column:
    """In how many places the parity sketches of ``one`` and ``two`` differ."""
    return sum(F.bit_count(F.col(f"one.{sketch}")[i].bitwiseXOR(F.col(f"two.{sketch}")[i])) for i in range(words))


def _folded() -> Column:
    """The parity sketch folded to FOLDED_WORDS words: that of the same set with fewer places."""
    words = [F.col("parity")[i] for i in range(PARITY_BITS // 64)]
    return F.array(*[reduce(Column.bitwiseXOR, words[i::FOLDED_WORDS]) for i in range(FOLDED_WORDS)])


def _possible_pairs(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs (a, b) that share a segment and that sizes and sketches do not rule out.

    Texts can meet in many segments, so there they are compared by size and
    folded sketch only.  Full sketches are looked up once for each pair left.
    """
    members = members.join(sketches.select("owner", "size", _folded().alias("folded")), "owner")
    one, two = members.alias("one"), members.alias("two")
    sizes = F.col("one.size") + F.col("two.size")
    wanted = ((F.col("one.owner") < F.col("two.owner"))
              & (4 * F.least("one.size", "two.size") >= 3 * F.greatest("one.size", "two.size"))
              & (7 * _apart("folded", FOLDED_WORDS) <= sizes))
    pairs = (one.join(two, (F.col("one.bucket") == F.col("two.bucket")) & wanted)
             .select(F.col("one.owner").alias("a"), F.col("two.owner").alias("b")).distinct())

    wide = F.aggregate(F.zip_with("one.wide", "two.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, x: total + x)
    near = (7 * _apart("parity", PARITY_BITS // 64) <= sizes) & F.coalesce(7 * wide <= sizes, F.lit(True))
    return (pairs.join(sketches.alias("one"), F.col("a") == F.col("one.owner"))
            .join(sketches.alias("two"), F.col("b") == F.col("two.owner")).filter(near).select("a", "b"))
