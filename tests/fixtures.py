"""Small review tables built by the tests, with the odd rows cleaning must
handle. All values are made up for the tests."""

from __future__ import annotations

from reviewlens.schema import REVIEW_SCHEMA

T_2021_02_01 = 1612137600000
LAST_MS_OF_2020 = 1609459199999
FIRST_MS_OF_2021 = 1609459200000


def _row(asin, parent, rating, text, ts, votes, verified, images=None):
    return (asin, parent, rating, "t", text, ts, "U1", votes, verified, images if images is not None else [])


# (row, what cleaning does with it)
EDGE_ROWS = [
    _row("A1", "P1", 5.0, "x" * 49, LAST_MS_OF_2020, 3, True),  # very short, 2020-12-31 23:59:59
    _row("A1", "P1", 5.0, "x" * 49, LAST_MS_OF_2020, 3, True),  # copy of the first: dropped
    _row("A2", "P1", 4.0, "x" * 50, FIRST_MS_OF_2021, None, True),  # short; votes become 0
    _row("A2", "P1", 4.0, "x" * 50, FIRST_MS_OF_2021, 0, True),  # kept beside the previous row
    _row("A3", "P2", 3.0, "x" * 199, T_2021_02_01, 7, False),  # short, neutral
    _row("A3", "P2", 3.5, "x" * 200, T_2021_02_01, 7, None),  # medium, negative, not verified
    _row("A3", "P2", 1.0, "x" * 499, None, -1, True),  # medium, no year, negative votes kept
    _row("A4", "P3", 2.0, "x" * 500, T_2021_02_01, 0, True),  # long
    _row("A4", "P3", 5.0, "x" * 999, T_2021_02_01, 1, True),  # long
    _row(None, "P3", 5.0, "x" * 1000, T_2021_02_01, 20, False),  # very long, null product
    _row("A1", "P1", 5.0, "\t", T_2021_02_01, 0, True),  # a lone tab is text, length 1
    _row("A1", "P1", 5.0, "a\U0001F600", T_2021_02_01, 0, True),  # two code points
    _row("A1", "P1", 0.0, "x", T_2021_02_01, 0, True),  # rating too low
    _row("A1", "P1", 6.0, "x", T_2021_02_01, 0, True),  # rating too high
    _row("A1", "P1", None, None, T_2021_02_01, 0, True),  # rating step removes it first
    _row("A1", "P1", float("nan"), "x", T_2021_02_01, 0, True),  # NaN rating
    _row("A1", "P1", 5.0, None, T_2021_02_01, 0, True),  # null text
    _row("A1", "P1", 5.0, "", T_2021_02_01, 0, True),  # empty text
    _row("A1", "P1", 5.0, "   ", T_2021_02_01, 0, True),  # spaces only
]


def edge_reviews(spark):
    return spark.createDataFrame(EDGE_ROWS, REVIEW_SCHEMA)
