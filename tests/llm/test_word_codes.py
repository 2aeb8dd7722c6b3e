"""Texts must be cut into pieces that split into the same words as the whole."""

import random
from array import array

import pyarrow as pa
import regex

from shelfprice.llm.texts import texts
from shelfprice.llm.word_codes import SPLIT_PATTERN, WordCodes, chunk_starts


def pieces(made_up):
    """The pieces of some texts, in one list."""
    found = []
    for part in texts([pa.RecordBatch.from_pydict({"text": made_up})]):
        starts = chunk_starts(part).tolist()
        found += [part.data[a:b].tobytes().decode() for a, b in zip(starts, starts[1:] + [len(part.data)])]
    return found


def test_pieces_are_words_at_signs_and_line_ends():
    assert pieces(["One two.\nTwo, (one)\n\nit's 3x!"]) == [
        "One", " two", ".", "\n", "Two", ",", " (", "one", ")", "\n", "\n", "it", "'s", " 3", "x", "!"]


def test_pieces_split_like_whole_texts():
    draw = random.Random(1)
    # Made-up strings of characters that the split pattern treats in different ways.
    letters = [*"ab  \n\n\t\r''.,1 sdtvelrm9-!\x00\x1c\x7f\x0b",
               *"\u00a0\u00e9\u2003\u3000\u0301\u0660\u20ac\u4e2d\x85",
               "'s", "'re", "\U0001f600"]
    made_up = ["".join(draw.choices(letters, k=draw.choice((0, 1, 2, 5, 30)))) for _ in range(20000)]
    split = regex.compile(SPLIT_PATTERN).findall
    assert [w for piece in pieces(made_up) for w in split(piece)] == [w for text in made_up for w in split(text)]


def test_each_word_is_encoded_once():
    asked = []

    def encode(words):
        asked.extend(words)
        return [array("i", [len(w)]).tobytes() for w in words]

    codes = WordCodes(encode, splits=True)
    for text in (" one two. one\n", " two one."):
        for part in texts([pa.RecordBatch.from_pydict({"text": [text]})]):
            codes.encode(part)
    assert sorted(asked) == ["\n", " one", " two", "."]
