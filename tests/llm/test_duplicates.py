import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from changeyard.llm import near_duplicates as near_duplicates_module
from changeyard.llm.exact_duplicates import exact_duplicates
from changeyard.llm.near_duplicates import near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.mark.parametrize("digest_digits", [64, 0])
def test_exact_duplicates_match_grouping_by_text(docs, digest_digits):
    """With digests of no digits all texts collide and only their contents tell them apart."""
    rows = [(r.doc_id, (r.text or "").translate(LOWER)) for r in docs.collect()]
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[text].append(doc_id)
    best = {text: max(i for i in ids if i is not None) for text, ids in groups.items()}
    found = exact_duplicates(docs, digest_digits=digest_digits).collect()
    sha = {text: hashlib.sha256(text.encode()).hexdigest() for text in groups}
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == collections.Counter(
        (i, best[t], len(groups[t]), sha[t]) for i, t in rows)
    kept = [r for r in found if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(sha.values())
    assert all(r.doc_id == r.keep_id for r in kept)


def shingles(text):
    words = (text or "").translate(LOWER).replace("　", "_").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    groups = [{n} for n in range(len(sets))]
    for m, (_, a) in enumerate(sets):
        for n, (_, b) in enumerate(sets[:m]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                one, two = (next(g for g in groups if x in g) for x in (m, n))
                if one is not two:
                    groups.remove(two)
                    one |= two
    out = []
    for group in groups:
        ids = [sets[n][0] for n in group if sets[n][0] is not None]
        out += [(sets[n][0], len(sets[n][1]), min(ids) if ids else None) for n in group]
    return collections.Counter(out)


def test_near_duplicates_match_brute_force(docs):
    found = near_duplicates(docs).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(
        [(r.doc_id, r.text) for r in docs.collect()])


def test_chains_and_frequent_passages(spark):
    """Made-up texts: a chain of small edits, and unrelated texts around one passage."""
    words = [f"w{i}" for i in range(80)]
    chain = []
    for i in range(12):
        words[i * 6] = f"edit{i}"
        chain.append(" ".join(words))
    passage = " ".join(f"common{i}" for i in range(30))
    around = [" ".join(f"own{n}x{i}" for i in range(n % 7 * 5)) + " " + passage + f" end{n}" for n in range(60)]
    rows = list(enumerate(chain + around))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates(docs).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute_force(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert exact_duplicates(empty).count() == 0


def test_copies_of_a_text_do_not_fill_one_group(spark, monkeypatch):
    """Made-up texts: each group gets the signatures of a few copies at most."""
    whole = near_duplicates_module._shared_segments

    def small_groups(table):
        assert sum(len(x.as_py()) for x in table["signatures"]) < 100_000
        return whole(table)

    monkeypatch.setattr(near_duplicates_module, "_shared_segments", small_groups)
    text = " ".join(f"word{i}" for i in range(200))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    assert near_duplicates(docs).filter("component_id = 0").count() == 3000


def test_every_link_is_counted(spark):
    """Made-up texts: groups of near copies in which nearly all are linked with each other, one text twice."""
    texts = [" ".join(f"edit{n}" if i == n * 9 else f"g{group}w{i}" for i in range(150)) for group in range(3) for n in range(12)]
    rows = list(enumerate([*texts, texts[0]]))
    sets = {shingles(t) for t in texts}
    links = {a: sum(a != b and 100 * len(a & b) >= 75 * len(a | b) for b in sets) for a in sets}
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == {i: links[shingles(t)] for i, t in rows}
    assert min(links.values()) == 11
