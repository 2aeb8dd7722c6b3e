"""Brand names from page markup, read with an HTML parser.

Whether a text stands directly inside an element can't be told by regular expressions. Only
pages whose JSON-LD names no brand come here.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements that never hold text and have no end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _BrandReader(HTMLParser):
    """Keeps the first text directly inside an element of each markup form."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[str | None] = [None, None, None]
        self.open = [("", (), False)]  # tag, forms it has, whether it is or lies in a brand element
        self.text = ""

    def _end_text(self) -> None:
        if self.text:
            for form in self.open[-1][1]:
                if self.found[form] is None:
                    self.found[form] = self.text
            self.text = ""

    def handle_data(self, data: str) -> None:
        self.text += data

    def handle_comment(self, data: str) -> None:
        self._end_text()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_text()
        if tag in _VOID:
            return
        values = {name: value or "" for name, value in reversed(attrs)}
        names, prop, inside = values.get("class", ""), values.get("itemprop"), self.open[-1][2]
        has = ("brandName" in names.split(), "brand" in names, inside and prop == "name")
        self.open.append((tag, tuple(form for form in range(3) if has[form]), inside or prop == "brand"))

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def close(self) -> None:
        super().close()
        self._end_text()


def read_brand(html: str) -> str:
    """The trimmed brand text of a page, from the first of three markup forms that has any text.

    The forms are: an element with the class `brandName`; one whose class contains `brand`; an
    itemprop `name` within an itemprop `brand`. Blank text counts and gives ''.
    """
    reader = _BrandReader()
    reader.feed(html)
    reader.close()
    return next((text for text in reader.found if text is not None), "").strip()


@F.pandas_udf(T.StringType())
def markup_brand(html: pd.Series) -> pd.Series:
    """`read_brand` of every page; null for null."""
    return html.map(read_brand, na_action="ignore")
