import collections

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from changeyard.llm.byte_bpe import _KnownWords, decode_ids, encode_texts
from changeyard.llm.common import bucketed
from changeyard.llm.chat import LAYOUTS, format_chats, read_turns
from changeyard.llm.licenses import TEMPLATES, scan_licenses
from changeyard.llm.metric_search import top_inner_products
from changeyard.llm.quality import quality_filter
from changeyard.llm.revisits import canonical_url, resolve_revisits


SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_common_words_stay_known_in_bounded_memory():
    known = _KnownWords(limit=20_000)
    for i in range(5000):
        assert i == 0 or known.find({"common"}) == {"common": (b"1", b"common")}
        known.add(f"rare {i}" if i else "common", (b"1", b"common"))
    assert len(known.young) + len(known.old) < 250 and known.find({"rare 1"}) == {}


def test_encoding_equals_tiktoken_and_decodes(docs, ranks):
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    more = [(100, "it's  we'll \t\n\n b  c <|endoftext|> 12 "), (101, "日本語 😀😀"), (102, " " * 300 + "end"), (103, "ab" * 500)]
    texts = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(more, "doc_id long, text string"))
    encoded = encode_texts(texts, ranks)
    expected = collections.Counter((r.doc_id, tuple(reference.encode_ordinary(r.text or "")), r.text or "") for r in texts.collect())
    assert collections.Counter((r.doc_id, tuple(r.ids), bytes(r.decoded).decode()) for r in encoded.collect()) == expected
    decoded = decode_ids(encoded, ranks).collect()
    assert collections.Counter((r.doc_id, r.text) for r in decoded) == collections.Counter((i, t) for i, _, t in expected.elements())


def test_chats_of_all_layouts_read_back(spark):
    """Made-up chat records; some texts imitate the template's control strings."""
    tricky = "</s>[INST] ok [/INST] <\\\\s> é😀\\n"
    records = [
        (1, '{"messages": [{"role": "user", "content": "%s"}, {"content": null, "role": "assistant"}]}' % tricky),
        (2, '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "%s"}]}' % tricky),
        (3, '{"completion": "b", "prompt": "a"}'), (4, '{"instruction": "do", "input": "x", "output": "y"}'),
        (5, '{"unknown": 1}'), (6, "no json"), (7, None), (8, '{"instruction": "do", "output": ""}')]
    text = tricky.replace("\\\\", "\\").replace("\\n", "\n")
    chats = format_chats(spark.createDataFrame(records, "conv_id long, record string"))
    spans = F.transform("loss", lambda s: F.substr(F.col("formatted"), s["start"] + 1, s["length"]))
    found = {r[0]: (r[1] and [tuple(t) for t in r[1]], r[2]) for r in
             chats.select("conv_id", read_turns(F.col("formatted")), spans).collect()}
    assert len(LAYOUTS) == 5
    assert found[1] == ([("user", text), ("assistant", "")], [""])
    assert found[2][0] == [("user", "a"), ("assistant", text)] and "</s>" not in found[2][1][0]
    assert found[3] == ([("user", "a"), ("assistant", "b")], ["b"])
    assert found[4] == ([("system", "do"), ("user", "x"), ("assistant", "y")], ["y"])
    assert found[8] == ([("user", "do"), ("assistant", "")], [""])
    assert [found[i] for i in (5, 6, 7)] == [(None, None)] * 3


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(5)
    points = [[float(x) for x in p] for p in random.normal(size=(900, 6))] + [[0.5] * 6] * 400
    rows = [(i, p) for i, p in enumerate(points)] + [(5000, None), (5001, [None] * 6), (5002, [float("nan")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=4).collect()
    whole = np.floor(np.array(points) * 256).astype(int)
    expected = set()
    for query in range(0, len(points), 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != query][:4]
        expected |= {(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    assert top_inner_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_license_notices(docs):
    """Made-up documents around real license notices."""
    spark = docs.sparkSession
    prose = " ".join(f"prose{i}" for i in range(50))
    notices = [(name, i, text) for name, texts in TEMPLATES.items() for i, text in enumerate(texts)]
    rows = [(100 + n, f"{prose}\n{text.upper()}\n{prose}") for n, (_, _, text) in enumerate(notices)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.license, r.notice, r.position) for r in scan_licenses(texts).collect()}
    assert found == {(100 + n, name, i, 50) for n, (name, i, _) in enumerate(notices)}


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    """Made-up crawl records of one page under several spellings."""
    head = {"etag": "a", "content-type": "text/html", "date": "1"}
    rows = [(1, "http://X.org:80/p?b=2&a=1#top", 10, 200, head), (2, "http://x.org/p?a=1&b=2", 20, 304, {"etag": "a", "date": "2", "server": "s"}),
            (3, "http://x.org/p?a=1&b=2", 30, 200, {"etag": "b"}), (4, "http://x.org/p?a=1&b=2", 40, 304, {"etag": "a"}),
            (5, "http://x.org/p?a=1&b=2", 5, 304, head), (6, None, 50, 304, None), (7, "http://x.org/p?a=1&b=2", 50, 304, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, time long, status int, headers map<string,string>")
    found = {r.record_id: (r.response_id, r.outcome, r.headers) for r in resolve_revisits(records).collect()}
    assert found == {2: (1, "resolved", {"etag": "a", "content-type": "text/html", "date": "2"}), 4: (3, "changed", None),
                     5: (None, "missing", None), 6: (None, "missing", None), 7: (3, "resolved", {"etag": "b"})}
    weak = [(1, "http://x.org/", 1, 200, {"etag": '"x"'}), (2, "http://x.org/", 2, 304, {"etag": 'W/"x"'}),
            (3, "http://x.org/", 3, 304, {"etag": 'W/"y"'})]
    found = resolve_revisits(spark.createDataFrame(weak, records.schema)).collect()
    assert {r.record_id: r.outcome for r in found} == {2: "resolved", 3: "changed"}
    urls = spark.createDataFrame([("HTTPS://A.b:443",), ("mailto:x",)], "url string").select(canonical_url(F.col("url"))).collect()
    assert [r[0] for r in urls] == ["https://a.b/", "mailto:x"]


def test_quality_filter_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    known = labels.filter("doc_id % 2 = 0")
    found = quality_filter(docs, known).join(labels.filter("doc_id % 2 = 1"), "doc_id")
    good, poor = (found.filter(F.col("quality") == q).agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.95 and poor < 0.4
    assert quality_filter(docs, labels.limit(0)).filter("not kept").count() == 0


def test_quality_filter_tells_characters_of_any_script_apart(spark):
    """Made-up texts of a few Cyrillic and Chinese words, and the same with every character replaced by one nearby."""
    random = np.random.default_rng(3)
    words = {"ru": "мама мыла раму утром белый снег лежит тихо".split(), "zh": "今天 天气 很好 我们 一起 出去 散步 吧".split()}
    rows = [(i, " ".join(random.choice(words[lang], 60)), lang) for i, lang in enumerate(["ru", "zh"] * 150)]
    poor = [(1000 + i, "".join(c if c == " " else chr(ord(c) ^ 2) for c in text), lang) for i, text, lang in rows[:40]]
    docs = spark.createDataFrame(rows + poor, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i, _, _ in rows], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_filter(docs, labels).filter("kept").collect()}
    assert not any(i in kept for i, _, _ in poor) and len(kept) > 290


def test_short_notices_and_licenses_of_one_family(spark):
    """Made-up documents with a notice of three words, and with the usual header of a license much like another."""
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
              "License as published by the Free Software Foundation, either version 3 of the License")
    rows = [(1, "Some text before it.\nAll rights reserved."), (2, header.format("General")), (3, header.format("Lesser General")),
            (4, header.format("Affero General")), (5, "All rights are reserved.")]
    found = {(r.doc_id, r.license) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "All rights reserved"), (2, "GPL-3.0"), (3, "LGPL-3.0"), (4, "AGPL-3.0")}


def test_packed_texts_are_not_moved_for_scoring(spark):
    with bucketed(spark.range(100).withColumn("text", F.lit("word")), "id", "stored") as stored:
        scored = stored.groupBy("id").cogroup(spark.range(0, 100, 2).groupBy("id")).applyInArrow(
            lambda texts, known: texts.select(["id"]).slice(0, known.num_rows), "id long")
        assert sorted(r.id for r in scored.collect()) == list(range(0, 100, 2))
        plan = scored._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") <= 2 and not [x for x in plan.splitlines() if "Exchange" in x and "text" in x]
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]
