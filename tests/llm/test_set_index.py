"""Sets must be of one family if they are linked, and hardly ever if they are unrelated."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfprice.llm import jaccard_join, texts


@pytest.mark.parametrize("percent", [75, 80, 85, 95, 100])
def test_linked_sets_share_a_part(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(1, 40), *rng.integers(40, 900, 150)]:
        union = np.unique(rng.integers(0, 1 << 64, n, dtype=np.uint64))
        apart = rng.permutation(n)[: n - (percent * n + 99) // 100]  # the most that linked sets may differ in
        at = rng.integers(0, len(apart) + 1) if n % 2 else 0
        one, other = (np.delete(union, some) for some in (apart[:at], apart[at:]))
        # The rarity of a shingle is the same in every set; here many shingles are common.
        found = [jaccard_join.rarest_parts(x, (x % np.uint64(3)).astype(np.int64), percent) for x in (one, other)]
        assert len(np.intersect1d(*found)), (n, at)


def test_unrelated_texts_are_of_no_family(spark):
    draw = random.Random(2)
    made_up = [" ".join(draw.choices("abcdefghijklmnopqrst", k=300)) for _ in range(400)]  # many share shingles
    docs = spark.createDataFrame([*enumerate(made_up), (400, made_up[7] + " end")], "doc_id long, text string")
    index = jaccard_join.shingle_index(docs, 4, 85, jaccard_join.common_shingles(docs, 4))
    found = {r.id: r.family for r in jaccard_join.families(index.withColumnRenamed("doc_id", "id")).collect()}
    assert found[400] == found[7] and len(found) < 20


def test_counting_shingles_takes_little_memory():
    draw = np.random.default_rng(6)
    held = [draw.integers(200_000, size=1000).astype(np.uint64) for _ in range(1000)]
    values, counts = np.unique(np.concatenate(held), return_counts=True)
    size = sum(one.nbytes for one in held)
    tracemalloc.start()
    often, times = jaccard_join.held_often(held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert often.tolist() == values[counts >= 4].tolist() and times.tolist() == counts[counts >= 4].tolist()
    assert peak < 3 * size and held == []
    assert [len(x) for x in jaccard_join.held_often([values[:2]])] == [0, 0]


def test_unused_memory_is_released_after_each_batch(monkeypatch):
    released = []
    monkeypatch.setattr(texts, "release_memory", lambda: released.append(1))
    batch = pa.RecordBatch.from_pydict({"text": ["one", None, "two words"]})
    assert sum(len(part) for part in texts.texts([batch] * 3)) == 9 and len(released) == 3
