"""Main text of web pages by two passes of rules over their blocks.

The first pass decides the clear blocks by link density, length and density of stop
words. The second gives each undecided block, mostly a short one, the label of its nearest decided
neighbours.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.html_blocks import Block, read_blocks

#: Above this share of characters in links a block is navigation.
MAX_LINK_DENSITY = 0.5
#: Blocks of fewer words are too short to decide by their words.
MIN_WORDS = 10
#: From this share of stop words on a block is prose.
MIN_STOP_DENSITY = 0.2
#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can for from had has have he her his if in into is it its more not of on
    one or out she so than that the their there they this to was we were what when which who will with would you your
    als am auch auf aus bei bin bis das dass dem den der des die du durch ein eine einem einen einer er es für hat ich ihr im ist mit nach
    nicht noch nur oder sein sich sie sind über um und uns vom von vor war wenn wie wir wird zu zum zur
    au aux avec ce ces cette dans de du elle en est et été être il ils je la le les leur mais ne nous on ou où par pas plus pour qu que qui sa
    se ses son sur un une vous al como con del el era esta este ha hay las lo los más muy no o para pero por sin sobre su sus también y
    ya""".split()
)
_WORD = re.compile(r"[^\W\d_]+")


def first_pass(block: Block) -> bool | None:
    """True: content. False: not content. None: left to its neighbours.

    In an article a block of links is none of the menus, which lie outside."""
    if block.linked > MAX_LINK_DENSITY * len(block.text):
        return None if block.inside else False
    found = _WORD.findall(block.text.lower())
    if len(found) < MIN_WORDS:
        return None
    if sum(w in STOP_WORDS for w in found) >= MIN_STOP_DENSITY * len(found):
        return True
    return None


def second_pass(labels: list[bool | None], edge: bool | None = None) -> list[bool]:
    """Undecided blocks take the label of the nearest decided blocks before and after.

    One of the two being content is enough, so an article keeps its short paragraphs beside an
    advert. ``edge`` stands for the missing neighbour at either end; without any label the
    block is kept."""

    def nearest(ordered: list[bool | None]) -> list[bool | None]:
        found, last = [], edge
        for label in ordered:
            last = last if label is None else label
            found.append(last)
        return found

    around = zip(labels, nearest(labels), nearest(labels[::-1])[::-1])
    return [bool(before or after or before is after is None) if label is None else label for label, before, after in around]


def main_text(page: str | None) -> str:
    """The article's blocks, joined by an empty line; '' if there are none.

    A page with an ``article`` or ``main`` element has its text there; in other pages all
    blocks outside the page furniture count. Forms are furniture too, unless an article stands in
    one or all prose of the page does."""
    blocks = read_blocks(page, furniture=False)
    outside = [b for b in blocks if not b.form]
    if outside or not any(map(first_pass, blocks)):
        blocks = outside
    inside = [b for b in blocks if b.inside]
    blocks, edge = (inside, True) if inside else (blocks, None)
    return "\n\n".join(b.text for b, keep in zip(blocks, second_pass([first_pass(b) for b in blocks], edge)) if keep)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each page as column ``into``, replacing one of that name.

    Null, empty and broken pages give '' or what text they hold; repeated rows and an empty
    table need no care, as each page is read alone."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    return pages.withColumn(into, extract(F.col(html)))
