"""Byte-level BPE encoding and decoding as DuckDB queries inside Spark tasks.

Encoding is a recursive query. Its state is one token list per distinct word; each
turn lays the lists out as token-position rows, joins neighbouring tokens to the
merge table and contracts each word's leftmost pair of lowest rank, until no pair
of any word is in the table. Decoding joins token ids to their bytes and
aggregates them in order of position.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfprice.llm.texts import Texts, texts
from shelfprice.llm.word_codes import ENCODED_BYTES, WordCodes

ENCODE_SQL = """
WITH RECURSIVE state(word, ids) USING KEY (word) AS (
    SELECT word, ids FROM letters
  UNION
    SELECT word, ids[:place - 1] || [merged] || ids[place + 2:]
    FROM (
        SELECT word, min(key) // 1000000000 AS merged, min(key) % 1000000000 AS place
        FROM (
            SELECT word, rank::BIGINT * 1000000000 + pos AS key
            FROM (
                SELECT word, unnest(ids[:-2]) AS first, unnest(ids[2:]) AS second,
                       generate_subscripts(ids[2:], 1) AS pos
                FROM state WHERE len(ids) > 1
            ) JOIN merges USING (first, second)
        ) GROUP BY word
    ) JOIN state USING (word)
)
SELECT ids FROM state ORDER BY word
"""

DECODE_SQL = """
SELECT array_to_string(list(piece ORDER BY pos), '') AS text
FROM tokens JOIN pieces USING (id)
GROUP BY doc ORDER BY doc
"""

#: Words to encode and texts to decode in one query: the more, the more memory each Python worker keeps.
WORDS_AT_ONCE, TEXTS_AT_ONCE = 5000, 100


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one line for each token, its bytes in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder and decoder of one rank file; a rank is also the token's id."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.size = len(ranks)
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        first, second, rank = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._load("merges", first=first, second=second, rank=rank)
        # Each byte of a token is stored as the character of the same number.
        self._load("pieces", id=pa.array(ranks.values(), pa.int32()), piece=[t.decode("latin-1") for t in ranks])
        self.codes = WordCodes(self._encode_words)

    def _load(self, name: str, **columns) -> None:
        self.db.register("loaded", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS FROM loaded")
        self.db.unregister("loaded")

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), WORDS_AT_ONCE):
            yield from self._encode_some(words[at : at + WORDS_AT_ONCE])

    def _encode_some(self, words: list[str]) -> list[bytes]:
        encoded = [word.encode() for word in words]
        places = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int32)
        letters = self.letters[np.frombuffer(b"".join(encoded), np.uint8)]
        self.db.register("letters", pa.table({"word": np.arange(len(words), dtype=np.int32),
                                              "ids": pa.ListArray.from_arrays(places, letters)}))
        found = self.db.sql(ENCODE_SQL).to_arrow_table().column("ids").combine_chunks()
        places, ids = (4 * found.offsets.to_numpy()).tolist(), found.values.to_numpy().tobytes()
        return [ids[a:b] for a, b in zip(places[:-1], places[1:])]

    def encode(self, part: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of some texts, and offsets: text i has ids[offsets[i]:offsets[i + 1]]."""
        return self.codes.encode(part)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes that each text's ids stand for; an id outside the vocabulary raises ValueError."""
        sizes = np.diff(offsets)
        out = [b""] * len(sizes)
        if not len(ids):
            return out
        if ids.min() < 0 or ids.max() >= self.size:
            raise ValueError("token id outside the vocabulary")
        for at in range(0, len(sizes), TEXTS_AT_ONCE):
            some = sizes[at : at + TEXTS_AT_ONCE]
            part = ids[offsets[at] : offsets[at + len(some)]]
            self.db.register("tokens", pa.table({
                "doc": np.repeat(np.arange(len(some), dtype=np.int32), some),
                "pos": np.arange(len(part), dtype=np.int32), "id": part}))
            found = self.db.sql(DECODE_SQL).fetchall()
            for i, (text,) in zip(np.flatnonzero(some), found, strict=True):
                out[at + i] = text.encode("latin-1")
        return out


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder for each Python worker and rank file; its word table serves later tasks too."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every whole text.

    Returns doc_id, ids (array of int) and decoded (the bytes that the ids give back).
    A null or empty text has no ids and decodes to nothing. Only doc_id and text are
    read, so further columns don't matter. Rows are dealt out by doc_id first, since a
    few large row groups would otherwise occupy a few cores only.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_file)
        for part in texts(batches, limit=ENCODED_BYTES):
            ids, offsets = pairs.encode(part)
            yield pa.RecordBatch.from_arrays(
                [part.rows.column("doc_id"), pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                 pa.array(pairs.decode(ids, offsets), pa.binary())], ["doc_id", "ids", "decoded"])

    return (docs.select("doc_id", "text").repartition("doc_id")
            .mapInArrow(run, "doc_id long, ids array<int>, decoded binary"))
