"""Token ids of texts, found once for each distinct word of a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import regex

from shelfprice.llm.texts import Texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text to encode at a time: the more, the fewer lookups of the same word.
ENCODED_BYTES = 1 << 22
_SPLIT = regex.compile(SPLIT_PATTERN)


def _kinds() -> np.ndarray:
    """Each byte's kind: 2 ASCII letter, 3 digit, 4 sign, 5 apostrophe, 6 space, 7 other ASCII white space.

    Others are 1, or 0 if they may be or begin white space or aren't printed.
    """
    kinds = np.zeros(256, np.uint8)
    kinds[0x21:0x7F] = 4
    kinds[0x80:] = 1
    kinds[[0xC2, 0xE1, 0xE2, 0xE3]] = 0  # first bytes of U+0085, U+00A0, U+1680, U+2000, U+3000
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 2
    kinds[0x30:0x3A] = 3
    kinds[0x27], kinds[0x20], kinds[0x09:0x0E] = 5, 6, 7
    return kinds


_KINDS = _kinds()
#: By the kinds of two neighbours (8 * first + second): whether to cut between them, and whether to cut before both.
_BETWEEN, _BEFORE = np.zeros((8, 8), bool), np.zeros((8, 8), bool)
_BETWEEN[2:6, 2:] = True
_BETWEEN[[2, 3, 4, 4, 5, 5, 5], [2, 3, 4, 5, 4, 5, 2]] = False  # 's and the like are words
_BETWEEN[7, 1:6] = True
_BEFORE[6:, 1:6] = True
_BETWEEN, _BEFORE = _BETWEEN.ravel(), _BEFORE.ravel()


def chunk_starts(part: Texts) -> np.ndarray:
    """Places where the texts can be cut so that the pieces split into the same words as the whole.

    Texts are cut where they begin, where ASCII letters, digits, signs and white space meet, and
    before the last of several white space characters, which the split pattern sets apart or joins
    to the next word. Most pieces are single words; around other characters they may hold several.
    """
    kinds = _KINDS[part.data]
    pairs = kinds[:-1] * np.uint8(8) + kinds[1:]
    cut = np.zeros(len(kinds), bool)
    cut[1:] = _BETWEEN[pairs]
    before = _BEFORE[pairs]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(kinds))]
    before[edges - 1] = False  # what follows there is another text
    cut[:-1] |= before
    cut[part.offsets[part.offsets < len(kinds)]] = True
    return np.flatnonzero(cut)


class WordCodes:
    """Encodes texts through a table of the words seen so far.

    `encode_words` gives each word's token ids as the bytes of 32-bit integers. Words, and
    chunks of several words (see `chunk_starts`), are remembered up to about `limit` bytes. Once
    half of that is new, those not met since the last such time are forgotten; meeting one again
    costs time and never changes a result. A word alone splits into itself, so one table serves both.
    With `splits`, `encode_words` splits chunks into words itself and gets them as they are.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], limit: int = 40_000_000,
                 splits: bool = False):
        self.encode_words, self.limit, self.splits = encode_words, limit, splits
        self.codes: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, part: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in one array, and offsets: text i has ids[offsets[i]:offsets[i + 1]]."""
        starts = chunk_starts(part)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(part) + 1, np.int64)
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(part.data)).astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(part.data))]).dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        if self.size > self.limit // 2:
            self.older, self.codes, self.size = self.codes, {}, 0
        self._learn(self._unknown(distinct))
        codes = pa.array([self.codes[c] for c in distinct], pa.large_binary()).take(chunks.indices)
        _, places, ids = codes.buffers()
        places = np.frombuffer(places, np.int64)[: len(codes) + 1] // 4
        return np.frombuffer(ids, np.int32)[: places[-1]], places[np.searchsorted(starts, part.offsets)]

    def _unknown(self, pieces: list[bytes]) -> list[bytes]:
        """The pieces without known codes; codes of older ones are kept for longer."""
        new = [p for p in pieces if p not in self.codes]
        again = [p for p in new if p in self.older]
        self._keep(again, [self.older.pop(p) for p in again])
        return [p for p in new if p not in self.codes] if again else new

    def _learn(self, chunks: list[bytes]) -> None:
        if self.splits:
            if chunks:
                self._keep(chunks, self.encode_words([c.decode() for c in chunks]))
            return
        split = [_SPLIT.findall(c.decode()) for c in chunks]
        new = self._unknown([word.encode() for word in sorted(set().union(*split))])
        if new:
            self._keep(new, self.encode_words([word.decode() for word in new]))
        several = [(c, words) for c, words in zip(chunks, split) if len(words) > 1]
        self._keep([c for c, _ in several], [b"".join(self.codes[w.encode()] for w in words) for _, words in several])

    def _keep(self, pieces: Iterable[bytes], codes: Iterable[bytes]) -> None:
        for piece, code in zip(pieces, codes, strict=True):
            self.codes[piece] = code
            self.size += len(piece) + len(code) + 160  # two byte strings and their place in the table
