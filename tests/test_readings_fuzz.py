"""The plain and quoted readings against plain-Python readings, on generated upload lines.

Lines are built from cells that may hold commas, doubled quotes, spaces or nothing, joined by
commas, sometimes quoted, sometimes ended by a carriage return; blank lines and repeated headers
are mixed in. All of it is made up for the test.
"""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabtally.sources.tables import UPLOAD_LINES_SCHEMA
from tabtally.sources.uploads import file_headers, plain_reading, quoted_reading
from tests import brute

HEADER = ",".join(brute.COLUMNS)
plain_text = st.text(alphabet="ab 7-+", max_size=4)
quoted_text = st.text(alphabet='ab ,"7', max_size=5)


@st.composite
def cell(draw):
    if draw(st.booleans()):
        return draw(plain_text)
    inner = draw(quoted_text)
    return '"' + inner.replace('"', '""') + '"'


@st.composite
def line(draw):
    kind = draw(st.sampled_from(["data", "data", "data", "blank", "header"]))
    if kind == "blank":
        text = ""
    elif kind == "header":
        text = HEADER
    else:
        text = ",".join(draw(st.lists(cell(), min_size=1, max_size=9)))
    return text + ("\r" if draw(st.booleans()) else "")


files = st.lists(st.lists(line(), min_size=0, max_size=6), min_size=1, max_size=3)
SETTINGS = settings(
    max_examples=int(os.environ.get("FUZZ_EXAMPLES", "10")), deadline=None, suppress_health_check=list(HealthCheck)
)


def table(spark, generated):
    rows = []
    for i, body in enumerate(generated):
        name = f"f{i}.csv"
        rows += [(name, n + 1, text) for n, text in enumerate([HEADER] + body)]
    return spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA), rows


def plain_cells(text: str) -> list:
    if text == "":
        return [""]
    trimmed = text.rstrip(",")
    return trimmed.split(",") if trimmed else []


@SETTINGS
@given(files)
def test_quoted_reading_matches_python_csv(spark, generated):
    lines, rows = table(spark, generated)
    expected = []
    for name, n, text in rows:
        stripped = brute.strip_cr(text)
        if n == 1 or stripped == "":
            continue
        cells = brute.quoted_cells(stripped)
        expected.append((name, n) + tuple(cells[c] for c in brute.COLUMNS))
    got = [tuple(r) for r in quoted_reading(lines, file_headers(lines)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@SETTINGS
@given(files)
def test_plain_reading_matches_python_split(spark, generated):
    lines, rows = table(spark, generated)
    expected = []
    for name, n, text in rows:
        cells = plain_cells(brute.strip_cr(text))
        first = cells[0] if cells else None
        if first == "id":
            continue
        padded = (cells + [None] * 7)[:7]
        expected.append((name, n) + tuple(padded))
    got = [tuple(r) for r in plain_reading(lines, file_headers(lines)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
