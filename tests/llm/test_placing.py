import collections

import pytest

from changeyard.llm.mixing import mix_sources, pfair_period, whole_shares
from changeyard.llm.sharding import shard_documents


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 1}, {f"s{i}": 1 + i ** 2 for i in range(20)}])
def test_every_source_stays_within_one_block_of_its_share(weights):
    shares = whole_shares(weights, 64 * len(weights))
    slots = sum(shares.values())
    assert slots == 64 * len(weights)
    served = collections.Counter()
    for source, block, slot, release, deadline in pfair_period(shares):
        assert block == served[source] and release <= slot < deadline
        served[source] += 1
        assert all(abs(served[s] - (slot + 1) * n / slots) < 1 for s, n in shares.items())


def test_mixture_places_every_row_once(docs):
    rows = mix_sources(docs, block_size=100).collect()
    assert collections.Counter(r.doc_id for r in rows) == collections.Counter(r.doc_id for r in docs.collect())
    for source in {r.source for r in rows}:
        own = sorted((r.offset, r.size, r.slot) for r in rows if r.source == source)
        assert [r[0] for r in own] == [sum(x[1] for x in own[:i]) for i in range(len(own))]
        assert [r[2] for r in own] == sorted(r[2] for r in own)


def test_shards_are_even_gapless_and_keep_copies_together(spark, docs):
    texts = [f"copy {i % 9}" for i in range(90)] + [f"single {i}" for i in range(150)]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = shard_documents(docs.select("doc_id", "text").union(more), shards=4).collect()
    counts = collections.Counter(r.shard for r in rows)
    assert len(rows) == docs.count() + 240 and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))
    shards = collections.defaultdict(set)
    for r in rows:
        shards[r.text_crc32].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_only_groups_larger_than_a_shard_are_split(spark):
    texts = ["everywhere"] * 2000 + [f"copy {i % 100}" for i in range(2000)] + [f"single {i}" for i in range(2000)]
    rows = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6000))
    assert set(collections.Counter(r.shard for r in rows).values()) == {750}
    shards = collections.defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
    assert [text for text, s in shards.items() if len(s) > 1] == ["everywhere"]


def test_pairs_stay_together_when_nearly_all_rows_are_paired(spark):
    texts = [f"pair {i // 2}" for i in range(1800)] + [f"single {i}" for i in range(200)]
    rows = shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert set(collections.Counter(r.shard for r in rows).values()) == {250}
    assert len({(texts[r.doc_id], r.shard) for r in rows}) == 900 + 200


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty).count() == 0
    assert shard_documents(empty).count() == 0
