"""Byte-level BPE encoding and decoding of whole texts.

Each task splits its texts into words and runs DuckDB over the distinct ones.  A
recursive query holds a row per token of every word.  In each step the rows join
the merge table, and in every word the pair of lowest rank is contracted, from
the left, until no pair is left to merge.  An ordered aggregation of the token
rows then gives the ids and, over the vocabulary, the decoded bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeyard.llm.common import pick

# Possessive runs (++) match what greedy ones would, without keeping places to return to.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"""

# Words of the texts encoded together, different words contracted by one query, and
# bytes of encoded words in each of the two generations that a worker remembers.
RUN_WORDS = 300_000
QUERY_WORDS = 30_000
KNOWN_BYTES = 40 << 20

# A remembered word takes about this many bytes beside its text, ids and decoded bytes.
WORD_OVERHEAD = 180

# Words up to this many bytes contract one pair per step, which needs fewer joins;
# longer ones contract all pairs of the lowest rank at once, which needs fewer steps.
SHORT_WORD = 32

ENCODE_SQL = """
WITH RECURSIVE state(word, pos, id, done) AS (
  SELECT word, pos, id, false FROM letters
  UNION ALL
  (WITH pairs AS (
     SELECT word, pos, id, merged
     FROM (SELECT word, (row_number() OVER w)::INT AS pos, id, lead(id) OVER w AS next_id
           FROM state WHERE NOT done WINDOW w AS (PARTITION BY word ORDER BY pos))
     LEFT JOIN merges ON id = left_id AND next_id = right_id),
   {contract})
)
SELECT word, list(id ORDER BY pos) AS ids, string_agg(piece, '' ORDER BY pos) AS decoded
FROM state JOIN vocabulary USING (id) WHERE done GROUP BY word ORDER BY word
"""

# The lowest rank and its leftmost position travel in one number.
CONTRACT_LEFTMOST = """
   best AS (SELECT word, min(merged * 4294967296 + pos) AS best FROM pairs GROUP BY word)
   SELECT word, pos, CASE WHEN pos = best % 4294967296 THEN (best // 4294967296)::INT ELSE id END, best IS NULL
   FROM pairs JOIN best USING (word) WHERE best IS NULL OR pos <> best % 4294967296 + 1
"""

# In a run of equal tokens every second pair overlaps the one before it.
CONTRACT_ALL = """
   best AS (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
   hits AS (SELECT word, pos, merged, pos - row_number() OVER (PARTITION BY word ORDER BY pos) AS run
            FROM pairs JOIN best USING (word, merged)),
   taken AS (SELECT word, pos, merged
             FROM (SELECT *, min(pos) OVER (PARTITION BY word, run) AS start FROM hits)
             WHERE (pos - start) % 2 = 0)
   SELECT p.word, p.pos, coalesce(t.merged, p.id), b.merged IS NULL
   FROM pairs p JOIN best b USING (word)
   LEFT JOIN taken t ON t.word = p.word AND t.pos = p.pos
   LEFT JOIN taken gone ON gone.word = p.word AND gone.pos = p.pos - 1
   WHERE gone.pos IS NULL
"""

DECODE_SQL = """
SELECT text, string_agg(piece, '' ORDER BY pos) AS decoded, count(*) AS found
FROM (SELECT text, unnest(ids) AS id, generate_subscripts(ids, 1) AS pos FROM encoded)
JOIN vocabulary USING (id) GROUP BY text
"""


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and a rank per line."""
    rows = spark.read.text(path if "://" in path else f"file://{os.path.abspath(path)}").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (r["value"].split() for r in rows if r["value"])}


class _KnownWords:
    """Encoded words in two generations, each bounded in bytes.

    When the younger generation is full, it becomes the older one, whose words
    are forgotten.  A word that is met again moves to the younger one, so common
    words stay known however many rare ones pass.
    """

    def __init__(self, limit: int = KNOWN_BYTES):
        self.limit, self.size = limit, 0
        self.young: dict[str, tuple[bytes, bytes]] = {}
        self.old: dict[str, tuple[bytes, bytes]] = {}

    def add(self, word: str, coded: tuple[bytes, bytes]) -> None:
        if self.size > self.limit:
            self.young, self.old, self.size = {}, self.young, 0
        self.young[word] = coded
        self.size += WORD_OVERHEAD + len(word) + len(coded[0]) + len(coded[1])

    def find(self, words: set[str]) -> dict[str, tuple[bytes, bytes]]:
        """The known ones of these words."""
        found = {w: self.young[w] for w in words if w in self.young}
        again = {w: self.old[w] for w in words if w in self.old and w not in found}
        for word, coded in again.items():
            self.add(word, coded)
        return found | again


class _Codec:
    """The tables of one vocabulary in a worker's own DuckDB, and the words encoded so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.letters = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.known = _KnownWords()
        self.words = regex.compile(SPLIT)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        # One character per byte: DuckDB aggregates text, not bytes.
        vocabulary = [(rank, token.decode("latin-1")) for token, rank in ranks.items()]
        self._table("merges", np.array(merges, np.int64).reshape(-1, 3).T, ("left_id", "right_id", "merged"))
        self._table("vocabulary", list(zip(*vocabulary)), ("id", "piece"))

    def _table(self, name: str, columns, names: tuple[str, ...]) -> None:
        self.db.register("_rows", pa.table(dict(zip(names, map(pa.array, columns)))))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM _rows")
        self.db.unregister("_rows")

    def _query(self, name: str, table: pa.Table, sql: str) -> pa.Table:
        self.db.register(name, table)
        result = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return result

    def _encode_words(self, words: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids, as 32-bit integers, and decoded bytes of each word; all words short or all long."""
        contract = CONTRACT_ALL if words and len(words[0].encode()) > SHORT_WORD else CONTRACT_LEFTMOST
        for start in range(0, len(words), QUERY_WORDS):
            data = [w.encode() for w in words[start:start + QUERY_WORDS]]
            lengths = np.array([len(x) for x in data])
            word = np.repeat(np.arange(len(data), dtype=np.int32), lengths)
            found = self._query("letters", pa.table({
                "word": word, "pos": np.arange(len(word), dtype=np.int32),
                "id": self.letters[np.frombuffer(b"".join(data), np.uint8)]}), ENCODE_SQL.format(contract=contract))
            ids = found["ids"].combine_chunks()
            flat = np.asarray(ids.flatten()).astype(np.int32).tobytes()
            ends = (4 * np.cumsum(np.asarray(ids.value_lengths()))).tolist()
            for a, b, text in zip([0, *ends], ends, found["decoded"].to_pylist()):
                yield flat[a:b], text.encode("latin-1")

    def _look_up(self, words: set[str]) -> dict[str, tuple[bytes, bytes]]:
        """Ids and decoded bytes of every word; the short ones are remembered."""
        coded = self.known.find(words)
        new = words.difference(coded)
        long = [w for w in new if len(w.encode()) > SHORT_WORD]  # of any length, and seldom seen again
        short = list(new.difference(long))
        for word, found in zip(short, self._encode_words(short)):
            coded[word] = found
            self.known.add(word, found)
        coded.update(zip(long, self._encode_words(long)))
        return coded

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Ids and decoded bytes of each text, in runs that share their new words."""
        run, size = [], 0
        for i, text in enumerate(texts):
            run.append(self.words.findall(text or ""))
            size += len(run[-1])
            if size >= RUN_WORDS or i == len(texts) - 1:
                known = self._look_up(set().union(*run))
                for words in run:
                    coded = [known[w] for w in words]
                    yield b"".join([c[0] for c in coded]), b"".join([c[1] for c in coded])
                run, size = [], 0

    def decode(self, ids: pa.Array) -> list[bytes]:
        """Bytes of each list of ids; an id outside the vocabulary is an error."""
        found = self._query("encoded", pa.table({"text": np.arange(len(ids)), "ids": ids}), DECODE_SQL).to_pydict()
        if sum(found["found"]) != len(ids.flatten()):
            raise ValueError("token ids outside the vocabulary")
        decoded = [b""] * len(ids)
        for i, text in zip(found["text"], found["decoded"]):
            decoded[i] = text.encode("latin-1")
        return decoded


@lru_cache(maxsize=1)
def _codec(ranks: Broadcast) -> _Codec:
    """The codec of a vocabulary, shared by all tasks that a worker runs."""
    return _Codec(ranks.value)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Encode every text and decode its ids again: doc_id, ids (array<int>), decoded (binary).

    The columns named in ``keep`` follow as they are.
    Special tokens have no meaning in texts.  Null and empty texts have no ids.
    Rows are encoded one by one, so repeated rows and ids need no care, and an
    empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                coded = list(codec.encode(part["text"].to_pylist()))
                ends = np.cumsum([0] + [len(ids) // 4 for ids, _ in coded]).astype(np.int32)
                flat = np.frombuffer(b"".join([ids for ids, _ in coded]), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, pa.array(flat)),
                     pa.array([text for _, text in coded], pa.binary()), *[part[name] for name in keep]],
                    ["doc_id", "ids", "decoded", *keep])

    rows = pick(docs, doc_id=id_col, text=text_col, **{name: name for name in keep}).withColumn(
        "doc_id", F.col("doc_id").cast("long"))
    schema = StructType.fromDDL("doc_id long, ids array<int>, decoded binary")
    return rows.mapInArrow(encode, StructType(schema.fields + [rows.schema[name] for name in keep]))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode lists of ids: doc_id and text, with bytes that are not UTF-8 replaced.

    A null or empty list gives an empty text; an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            texts = [x.decode("utf-8", "replace") for x in codec.decode(batch["ids"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = pick(encoded, doc_id=id_col, ids=ids_col).select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>")).alias("ids"))
    return rows.mapInArrow(decode, "doc_id long, text string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per text: number of tokens and SHA-256 of the ids in decimal and of the decoded bytes."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
