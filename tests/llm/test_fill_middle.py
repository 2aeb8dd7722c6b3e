"""Fill-in-the-middle texts against a plain reading of the rule, piece by piece and whole."""

import hashlib
import re

import pytest

from shelfprice.llm import fill_middle

#: Made-up texts: odd ones, marks inside a text, marks cut in half, and words and texts longer than a piece.
TEXTS = [None, "", " ", "one", "One two  three\n\tfour, café 😀 naïve", "has <P> inside", "<S>", "< P> <", "<M", "P><M<S",
         "same", "same", "a" * 70_000, "abc é " * 60_000, *(f"Text {i} < of > some words" * (i % 7) for i in range(300))]


def plain(doc_id, text):
    """What the new text should be: n, form, prefix and middle length, text."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    one, two, drawn, order = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text) or drawn % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, place long").repartition(3)


def test_round_trip_digests_follow_the_rule(docs):
    want = {i: plain(i, text) for i, text in enumerate(TEXTS)}
    assert {w[1] for w in want.values()} == {"plain", "psm", "spm"}
    found = fill_middle.round_trip_digests(fill_middle.rearranged_pieces(docs)).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        n, form, prefix, middle, output = want[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_whole_texts_and_bounded_pieces(docs):
    pieces = fill_middle.rearranged_pieces(docs)
    assert max(len(r.piece) for r in pieces.collect()) < fill_middle.PIECE_BYTES + 70_000
    assert {r.doc_id: r.text for r in fill_middle.rearranged_texts(pieces).collect()} == {
        i: plain(i, text)[4] for i, text in enumerate(TEXTS)}


def test_repeated_ids_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "two words"), (None, "other"), (5, "again"), (5, "again")],
                                 "doc_id long, text string")
    found = fill_middle.round_trip_digests(fill_middle.rearranged_pieces(docs)).collect()
    assert sorted(r.restored_sha256 for r in found) == sorted(
        hashlib.sha256(t.encode()).hexdigest() for t in ("two words", "other", "again", "again"))
    assert fill_middle.round_trip_digests(fill_middle.rearranged_pieces(docs.limit(0))).count() == 0
