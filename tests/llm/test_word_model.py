"""The word model against counts in plain Python, and its packed sequences against numpy."""

import collections
import math
import mmap
import re
import tempfile

import numpy as np
import pytest

from changeyard.llm import word_model
from changeyard.llm.monotone import Monotone, pack
from changeyard.llm.word_model import STRENGTH, score_texts, train_word_model


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def plainly(train, texts):
    """(id, tokens, known, base score, score) of each text; None ends a text and stands in front of the first word."""
    single, pairs = collections.Counter(), collections.Counter()
    for t in train:
        words = tokens(t)
        single.update(words)
        pairs.update(zip([None] + words, words))
    total = sum(single.values()) + len(single) + 1
    out = []
    for doc_id, text in texts:
        words = tokens(text)
        base = [(single[w] + 1) / total for w in words]
        score = [math.log10((pairs[v, w] + STRENGTH * p) / (single[v] + STRENGTH)) for v, w, p in zip([None] + words, words, base)]
        out.append((doc_id, len(words), sum(single[w] > 0 for w in words), sum(map(math.log10, base)), sum(score)))
    return out


@pytest.mark.parametrize("trie", [6 << 20, 100])
def test_scores_equal_plain_counts(spark, docs, monkeypatch, trie):
    monkeypatch.setattr(word_model, "TRIE_TOKENS", trie)
    monkeypatch.setattr(word_model, "PIECE", 500)
    random = np.random.default_rng(1)
    more = [(100 + i, " ".join(f"w{int(x)}" for x in random.zipf(1.4, 40) % 50)) for i in range(60)]
    texts = docs.select("doc_id", "text", "slot").union(spark.createDataFrame(more, "doc_id long, text string").selectExpr("*", "1"))
    texts = texts.withColumnRenamed("slot", "run").repartition(3, "doc_id")
    texts = texts.union(texts)  # equal runs of texts
    model = train_word_model(texts.filter("doc_id % 3 > 0"))
    rows = [(r.doc_id, r.text) for r in texts.collect()]
    expected = plainly([t for i, t in rows if i is not None and i % 3], rows)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = sorted((tuple(r) for r in score_texts(texts, model).collect()), key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, sorted(expected, key=key)):
        assert g[:3] == e[:3] and g[3] == pytest.approx(e[3], abs=1e-6)
        assert g[4] == pytest.approx(e[4], abs=0.01 * e[1])


def test_nothing_to_learn_from(spark, docs):
    model = train_word_model(docs.limit(0))
    assert {r.score for r in score_texts(docs, model).collect()} == {0.0}
    assert score_texts(docs.limit(0), model).count() == 0


def test_packed_sequences_find_successors_in_a_mapped_file():
    random = np.random.default_rng(2)
    for top, n in ((10, 50), (1 << 20, 5000), ((1 << 64) - 1, 3000), (7, 1), (5, 0)):
        values = np.sort(random.integers(0, top, n, np.uint64, endpoint=True))
        with tempfile.TemporaryFile() as file:
            lower, upper = pack(values)
            file.write(lower)
            file.flush()
            found = Monotone(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), upper)
            wanted = np.concatenate([values, random.integers(0, top, 500, np.uint64, endpoint=True)])
            at, equal = found.successors(wanted)
            assert (found.values() == values).all()
            assert (at == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()
