"""Search of documents for passages of benchmark items, small edits included.

Words are symbols, and so is each character of scripts without spaces. An item has two
windows, at its beginning and at its end, of a quarter to half its length: edits that spoil
one leave the other. In a document a window of each such length starts at every word. The
random walk of Chakraborty, Goldenberg and Koucky (CGK, 2016) embeds windows: at each step the
current word is written down and a random bit of its hash says whether to move on. A few
edits change few of the written words, so edit distance becomes Hamming distance, for which
repeated samples of positions are a locality-sensitive hash; RECALL decides how many there are.
Where a window agrees with one of an item in one sample, the text around it is compared with
the whole item exactly, by word edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfprice.llm.texts import Texts, mix, texts

#: The least share of passages with all the edits allowed that has to be found.
RECALL = 0.98
SAMPLES, POSITIONS = 8, 3  # of a walk, of a sample
MOST_WALKS = 60
LONGEST = 32
ITEMS_AT_ONCE = 20_000
MIN_WORDS = 5
STARTS_AT_ONCE = 1 << 14
#: First bytes of UTF-8 characters that stand for a word or a syllable: U+3000 to U+9FFF.
_CHARACTER = np.zeros(256, bool)
_CHARACTER[0xE3:0xEA] = True


def _symbols(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all symbols, A-Z in lower case, and the number of each text's first one."""
    starts, ends, first = part.words()
    alone = np.flatnonzero(_CHARACTER[part.data])
    if len(alone):  # cut words before and after these characters
        borders = np.union1d(np.append(starts, ends), np.append(alone, alone + 3))
        inside = np.searchsorted(starts, borders[:-1], side="right") > np.searchsorted(ends, borders[:-1], side="right")
        starts, ends = borders[:-1][inside], borders[1:][inside]
        first = np.searchsorted(starts, part.offsets)
    return part.hashes(starts, ends, lower=True), first


def _classes(lengths: np.ndarray) -> np.ndarray:
    """The window length of each item: the largest power of two within half of it, but from 4 to LONGEST."""
    return np.clip(2 ** np.floor(np.log2(np.maximum(lengths, 2) / 2)).astype(np.int64), 4, LONGEST)


@lru_cache(maxsize=1024)
def _sampled(length: int, walk: int) -> list[np.ndarray]:
    """Steps of the walk that each sample of a window length reads; fixed, so that all tasks agree."""
    chosen = np.random.default_rng([length, walk])
    return [np.sort(chosen.choice(3 * length // 2, min(POSITIONS, 3 * length // 2), replace=False))
            for _ in range(SAMPLES)]


def _walk(words: np.ndarray, starts: np.ndarray, samples: dict[int, int],
          walk: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(window length, sample number, signature of each start) of one walk.

    `samples` has the number of samples, over all walks, for each window length.
    """
    chosen = {(n, walk * SAMPLES + k): steps.tolist() for n, number in samples.items()
              for k, steps in enumerate(_sampled(n, walk)) if walk * SAMPLES + k < number}
    wanted = {step for steps in chosen.values() for step in steps}
    padded = np.append(words, np.uint64(0))
    bits, here = mix(padded, 100 + walk).view(np.int64), np.arange(len(padded))
    bits[-1] = 0
    written, at = {}, starts
    for step in range(max(wanted, default=-1) + 1):
        if step in wanted:
            written[step] = padded.take(at)
        at = (here + (bits >> step & 1)).take(at)
    for (n, k), steps in chosen.items():
        value = np.full(len(starts), k + 1, np.uint64)
        for step in steps:
            value *= np.uint64(0x9E3779B97F4A7C15)
            value += written[step]
        yield n, k, value


def _signatures(words: np.ndarray, starts: np.ndarray,
                samples: dict[int, int]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(window length, sample number, signature of each start) for all walks and samples."""
    for walk in range(-(-max(samples.values(), default=0) // SAMPLES)):
        yield from _walk(words, starts, samples, walk)


def edited(item: np.ndarray, edits: int, draw: np.random.Generator) -> np.ndarray:
    """The item with so many of its words replaced, deleted or followed by a new one."""
    kinds = np.zeros(len(item), np.int64)
    kinds[draw.choice(len(item), edits, replace=False)] = draw.integers(1, 4, edits)
    new = draw.integers(1, 1 << 63, len(item), dtype=np.uint64)
    pairs = np.stack([np.where(kinds == 1, new, item), new], axis=1)
    return pairs[np.stack([kinds != 2, kinds == 3], axis=1)]


@lru_cache(maxsize=256)
def samples_needed(length: int, edits_percent: int, recall: float = RECALL) -> int:
    """How many samples find `recall` of the passages that have all the edits allowed.

    Samples of one walk depend on each other, so the number is measured: on random items of
    several lengths that share the window length, each of which has to reach the recall.
    """
    draw = np.random.default_rng(length)
    shortest, longest = max(MIN_WORDS, 2 * length if length > 4 else 0), (4 if length < LONGEST else 8) * length - 1
    sizes = np.repeat(np.unique(np.linspace(shortest, longest, 8).astype(np.int64)), 500)
    items = [draw.integers(1, 1 << 63, size, dtype=np.uint64) for size in sizes]
    passages = [edited(item, len(item) * edits_percent // 100, draw) for item in items]
    sides = []
    for side in (items, passages):
        ends = np.cumsum([len(x) for x in side])
        sides.append((np.concatenate(side), np.append(ends - [len(x) for x in side], ends - length)))
    found = np.zeros(len(items), bool)
    for walk in range(MOST_WALKS):
        every = {length: (walk + 1) * SAMPLES}
        for (_, k, one), (_, _, other) in zip(*(_walk(*side, every, walk) for side in sides)):
            found |= (one == other).reshape(2, -1).any(axis=0)  # at the beginning or the end
            if found.reshape(-1, 500).mean(axis=1).min() >= recall:
                return k + 1
    raise ValueError(f"passages with {edits_percent} % of edits are too different to be found by samples")


def _best_end(item: np.ndarray, text: np.ndarray, most: int, free: int) -> tuple[int, int]:
    """(edits, end) of the item's best match in `text` that starts within the first `free` words or at the next.

    Stops with (most + 1, 0) when every match needs more than `most` edits.
    """
    steps = np.arange(len(text) + 1)
    row = np.maximum(steps - free, 0)
    for i, word in enumerate(item, 1):
        below = np.concatenate([[i], np.minimum(row[1:] + 1, row[:-1] + (text != word))])
        row = np.minimum.accumulate(below - steps) + steps
        if row.min() > most:
            return most + 1, 0
    end = int(np.argmin(row))
    return int(row[end]), end


def best_match(item: np.ndarray, words: np.ndarray, at: int, most: int) -> tuple[int, int, int]:
    """(edits, start, end) of the item's best match in `words` that starts at most `most` words from `at`."""
    if at >= 0 and np.array_equal(item, words[at : at + len(item)]):
        return 0, at, at + len(item)
    low = max(at - most, 0)
    text = words[low : max(at + len(item) + 2 * most, 0)]
    edits, end = _best_end(item, text, most, max(at + most, 0) - low)
    if edits > most:
        return edits, 0, 0
    _, used = _best_end(item[::-1], text[:end][::-1], most, 0)
    return edits, low + end - used, low + end


class ItemIndex:
    """The signatures of some benchmark items, searched with the windows of many texts."""

    def __init__(self, items: list[tuple[int, str]], edits_percent: int):
        batch = pa.RecordBatch.from_pydict({"item_id": pa.array([i for i, _ in items], pa.int64()),
                                            "text": pa.array([t for _, t in items], pa.string())})
        self.items: list[tuple[int, np.ndarray, int]] = []
        for part in texts([batch]):
            words, first = _symbols(part)
            for item_id, a, b in zip(part.rows.column("item_id").to_pylist(), first[:-1], first[1:]):
                if b - a >= MIN_WORDS:
                    self.items.append((item_id, words[a:b], int(b - a) * edits_percent // 100))
        self.distinct = [set(words.tolist()) for _, words, _ in self.items]
        sizes = _classes(np.array([len(w) for _, w, _ in self.items] or [1]))
        self.samples = {n: samples_needed(n, edits_percent) for n in sorted(set(sizes.tolist()))} if self.items else {}
        #: Each window's item, and its distance from the item's beginning.
        self.windows = [(i, offset) for i, (_, words, _) in enumerate(self.items)
                        for offset in sorted({0, len(words) - int(sizes[i])})]
        begins = np.cumsum([0] + [len(words) for _, words, _ in self.items])
        found: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for size, number in self.samples.items():
            members = [w for w, (i, _) in enumerate(self.windows) if sizes[i] == size]
            starts = np.array([begins[i] + offset for i, offset in map(self.windows.__getitem__, members)])
            joined = np.concatenate([words for _, words, _ in self.items])
            for n, sample, value in _signatures(joined, starts, {size: number}):
                found[n, sample] = list(zip(value.tolist(), members))
        self.tables = {}
        for key, pairs in found.items():
            values, numbers = (np.array(c, kind) for c, kind in zip(zip(*sorted(pairs)), (np.uint64, np.int64)))
            seen = np.zeros(1 << 16, bool)
            seen[(values & np.uint64(0xFFFF)).astype(np.int64)] = True
            self.tables[key] = (values, numbers, seen)

    def search(self, part: Texts) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, item_id, first word, words, edits) of each match, the best start of overlapping ones."""
        words, first = _symbols(part)
        if not len(words) or not self.items:
            return
        candidates = set()
        for begin in range(0, len(words), STARTS_AT_ONCE):
            near = words[begin : begin + STARTS_AT_ONCE + 2 * LONGEST]
            for n, sample, value in _signatures(near, np.arange(min(STARTS_AT_ONCE, len(near))), self.samples):
                values, numbers, seen = self.tables[n, sample]
                likely = np.flatnonzero(seen.take((value & np.uint64(0xFFFF)).view(np.int64)))
                left = np.searchsorted(values, value[likely], side="left")
                right = np.searchsorted(values, value[likely], side="right")
                for at, a, b in zip(likely[right > left].tolist(), left[right > left], right[right > left]):
                    candidates.update((begin + at, window) for window in numbers[a:b].tolist())
        likely = {(int(np.searchsorted(first, at, side="right")) - 1, self.windows[w][0], at - self.windows[w][1])
                  for at, w in candidates}
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, number, at in sorted(likely):
            item_id, item, most = self.items[number]
            own, at = words[first[text] : first[text + 1]], at - int(first[text])
            if (text, item_id) in best and best[text, item_id][0] == 0:
                continue  # the first verbatim match is the best one
            near = own[max(at - most, 0) : max(at + len(item) + 2 * most, 0)]
            if len(self.distinct[number].difference(near.tolist())) > most:
                continue  # each missing word takes an edit
            match = best_match(item, own, at, most)
            if match[0] <= most and match < best.get((text, item_id), (most + 1, 0, 0)):
                best[text, item_id] = match
        for (text, item_id), (edits, start, end) in sorted(best.items()):
            yield text, item_id, start, end - start, edits


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, each of which is searched in a pass of its own."""
    block = []
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        block.append(tuple(row))
        if len(block) == ITEMS_AT_ONCE:
            yield block
            block = []
    if block:
        yield block


def find_items(docs: DataFrame, benchmark: DataFrame, edits_percent: int = 10) -> DataFrame:
    """Find benchmark items within documents.

    Words are compared with A-Z in lower case; each Chinese or Japanese character counts as a
    word. A match may have up to `edits_percent` percent of
    the item's words inserted, deleted or replaced; of passages with that many edits at least
    RECALL are found, and all verbatim ones. Items of fewer than five words are common
    phrases rather than evidence and aren't searched for; null and empty texts match nothing.
    Returns doc_id, item_id, first_word (place of the match in the document), n_words and edits:
    the best match of each document and item.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, edits long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        index = ItemIndex(block, edits_percent)

        def run(batches: Iterable[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part in texts(batches):
                ids = part.rows.column("doc_id").to_pylist()
                rows = [(ids[text], *rest) for text, *rest in index.search(part)]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "first_word", "n_words", "edits"])

        result = result.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, edits_percent: int = 10) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    for block in _blocks(benchmark):
        index = ItemIndex(block, edits_percent)

        def run(batches: Iterable[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part in texts(batches):
                clean = np.ones(len(part), bool)
                clean[[text for text, *_ in index.search(part)]] = False
                yield part.rows.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
