"""Fill-in-the-middle examples against a version that cuts strings."""

import collections
import hashlib
import re

from pyspark.sql import functions as F

from changeyard.llm.infill import infill_digests, infill_examples, restore_texts

TOKENS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text, rate=50, suffix_first=80):
    text = text or ""
    tokens = TOKENS.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(tokens), "plain", None, None, text
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < suffix_first:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def with_more(docs):
    """Texts made up for the test: parts of sentinels, sentinels, control characters, many ids and a long text."""
    more = [(200 + i, t) for i, t in enumerate(["a <P> b", "<", "<S", "a< b<P c>", "x\x0by\x1cz é ", "日本 語 😀"] * 5)]
    more += [(300 + i, f" one two\n{i} three  ") for i in range(60)] + [(400 + i, "long tail " * 30_000) for i in range(4)]
    return docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(more, "doc_id long, text string"))


def test_examples_equal_string_version_and_restore(docs):
    texts = with_more(docs)
    for rate, first in ((50, 80), (100, 50)):
        examples = infill_examples(texts, rate=rate, suffix_first=first)
        rows = restore_texts(examples).collect()
        expected = collections.Counter((r.doc_id, *plainly(r.doc_id, r.text, rate, first), r.text or "") for r in texts.collect())
        assert collections.Counter(tuple(r) for r in rows) == expected
        assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_digests_and_clashing_columns(docs):
    texts = docs.withColumnRenamed("kept", "output").withColumn("form", F.lit("x"))
    got = collections.Counter(tuple(r) for r in infill_digests(infill_examples(texts)).collect())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    expected = collections.Counter()
    for r in texts.collect():
        *facts, output = plainly(r.doc_id, r.text)
        expected[(r.doc_id, *facts, sha(output), sha(r.text or ""))] += 1
    assert got == expected
    assert infill_digests(infill_examples(texts.limit(0))).count() == 0
