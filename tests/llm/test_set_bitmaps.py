"""Bitmaps of shingle sets must never rule out an overlap that two sets have."""

import numpy as np

from shelfprice.llm import jaccard_join


def test_bitmaps_bound_overlaps_from_above(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    sets = [base[:n] for n in (1, 60, 64, 65, 128, 129, 250, 1000)] + [base[20:150], base[500:], base[::2]]
    rows = [(i, len(x), jaccard_join.parities(x).tolist()) for i, x in enumerate(sets)]
    assert [len(r[2]) for r in rows[:8]] == [1, 1, 1, 2, 2, 4, 4, 16]
    bitmaps = spark.createDataFrame(rows, "id long, n long, bitmap array<long>")
    pairs = spark.createDataFrame([(a, b) for a in range(len(sets)) for b in range(len(sets))], "a long, b long")
    most = {(r.a, r.b): r.most for r in jaccard_join._most_shared(pairs, bitmaps).collect()}
    assert len(most) == len(sets) ** 2
    for (a, b), bound in most.items():
        assert len(np.intersect1d(sets[a], sets[b])) <= bound <= min(len(sets[a]), len(sets[b]))
    assert most[7, 7] == 1000 and most[9, 10] < 450  # half of each is shared: 250
