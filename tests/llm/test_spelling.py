"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from shelfprice.llm import spelling


def one_edit(a, b):
    """Whether two different strings differ by one inserted, deleted or replaced character."""
    if len(a) < len(b):
        a, b = b, a
    k = next((i for i in range(len(b)) if a[i] != b[i]), len(b))
    return a != b and (a[k + 1:] == b[k:] or a[k + 1:] == b[k + 1:])


def brute_force(words, min_letters, min_count, ratio):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= min_letters and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= ratio * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def found(words_df, **limits):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
            for r in spelling.spelling_variants(words_df, **limits).collect()}


@pytest.mark.parametrize("letters", ["ab", "abé", "aehmoprtéöß"])
def test_variants_match_brute_force(spark, letters):
    draw = random.Random(len(letters))
    base = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 10))) for _ in range(60)]
    words = [None, "", "x" * 3_000, "x" * 3_000, "x" * 2_999, "x" * 2_999]
    for word in base:
        words += [word] * draw.choice([1, 2, 5, 60, 700])
        for _ in range(4):  # made-up typos
            at = draw.randrange(len(word))
            words += [word[:at] + draw.choice(["", draw.choice(letters), word[at] * 2]) + word[at + 1:]] * draw.randrange(1, 5)
    rows = spark.createDataFrame([(w, 1, "x") for w in words], "word string, id long, key string")
    assert found(rows, min_letters=3) == brute_force(words, 3, 2, 10)


def test_forms_are_followed_to_the_last(spark):
    chain = ["planeta", "planet", "planets", "planetss", "planetsss", "planetssss"]
    words = [w for i, w in enumerate(chain[1:]) for w in [w] * (2 * 3 ** (5 - i))]
    got = found(spark.createDataFrame([(w,) for w in words], "word string"), min_letters=1, ratio=3)
    assert {w: r[1] for w, r in got.items()} == dict.fromkeys(chain[1:], "planet")
    assert got["planetssss"][0] == "planetsss"


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Café-AÇÚCAR naïve2 é_x"), (2, None), (3, ""), (4, "東京 12")],
                                 "doc_id long, text string")
    assert [(r.doc_id, r.word) for r in spelling.words_of(docs).collect()] == [
        (1, "café"), (1, "aÇÚcar"), (1, "naïve"), (1, "é"), (1, "x")]
    assert spelling.spelling_variants(spelling.words_of(docs.limit(0))).count() == 0
