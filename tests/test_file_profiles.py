"""Column descriptions and repeated files (files made up for the tests)."""

import random
import re
from statistics import median_low

import pytest

from pyspark.sql import functions as F

from tabtally.operators.running import in_ranges, running, with_neighbours
from tabtally.plans import file_profiles
from tabtally.sources.tables import UPLOAD_LINES_SCHEMA
from tests.oracle import assert_same, duck

pytestmark = pytest.mark.usefixtures("many_ranges")


def table(spark, files):
    rows = [(name, 3 * at - 5, line) for name, own in files.items() for at, line in enumerate(own)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA).repartition(6)


def test_running_totals_and_neighbours_cross_ranges(spark):
    rng = random.Random(4)
    rows = [("hot" if at % 3 else f"k{at % 5}", at, rng.randrange(9)) for at in range(500)]
    ranges = in_ranges(spark.createDataFrame(rows, "key string, at long, n long"), "key", "at")
    assert ranges.filter("key = 'hot'").select("_range").distinct().count() > 1
    found = {(row["key"], row["at"]): row["total"] for row in running(ranges, ["key"], "at", "total", F.col("n")).collect()}
    assert found == {(key, at): sum(n for other, before, n in rows if other == key and before <= at) for key, at, _ in rows}
    near = with_neighbours(in_ranges(ranges.select("at"), "at"), "at", "before", "after").collect()
    assert {(row["at"], row["before"], row["after"]) for row in near} == {(at, at - 1 if at else None, at + 1 if at < 499 else None) for at in range(500)}


def cells(line):
    line = re.sub(r"\r\Z", "", line)
    kept = re.sub(r",+\Z", "", line)
    return [""] if not line else kept.split(",") if kept else []


def test_columns_equal_plain_python(spark):
    rng = random.Random(2)
    values = ["7", "+7", "007", "-3", " 7", "1.5", "", "x", "٣", "9223372036854775807", "9223372036854775808", "a b"]
    files = {f"f{at}": ["id,n,,last", *(",".join(rng.choice(values) for _ in range(rng.randrange(6))) + rng.choice(["", "\r"]) for _ in range(at * 9))] for at in range(6)}
    files |= {"header only": ["a,b"], "repeated": ["a,b", "1,2", "a,9", ""], "commas": [",,", "1,2"], "blank": ["", "5"]}
    expected = set()
    for name, own in files.items():
        header = cells(own[0])
        rows = [found for found in map(cells, own) if (found or [None])[0] != (header or [None])[0]]
        for at, column in enumerate(header):
            texts = [row[at] for row in rows if at < len(row) and row[at]]
            whole = [int(x) for x in texts if re.fullmatch("[+-]?[0-9]+", x) and -(2**63) <= int(x) < 2**63]
            ends = (min(whole), max(whole), median_low(whole)) if whole else (None, None, None)
            expected.add((name, at, column, len(rows), len(rows) - len(texts), len(set(texts)), len(whole), *ends))
    found = file_profiles.describe_columns(table(spark, files)).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)


def test_repeated_files(spark):
    base = [f"line {at % 50}" for at in range(200)]
    files = {
        "b whole": base, "a whole": [line + "\r" for line in base], "c whole": base, "cut": base[:70], "cut shorter": base[:2], "one line": base[:1],
        "longest": [*base, "more"], "other end": [*base[:150], "changed"], "swapped": [base[1], base[0], *base[2:]], "blank": ["", ""], "blank too": ["", "", ""], "gap": [base[0], *base[2:]],
    }
    plain = {name: [line.removesuffix("\r") for line in own] for name, own in files.items()}
    expected = set()
    for name, own in plain.items():
        found = [(-len(other), original) for original, other in plain.items() if other[: len(own)] == own and (len(other), name) > (len(own), original)]
        if found and len(own) > 1:
            size, original = min(found)
            expected.add((name, original, len(own), -size - len(own)))
    assert len(expected) == 6
    lines = table(spark, files)
    assert {tuple(row) for row in file_profiles.repeated_files(lines).collect()} == expected
    assert file_profiles.repeated_files(lines.limit(0)).count() == 0


@pytest.mark.parametrize("job,sql", [("describe_uploads", "DESCRIBE_UPLOADS_SQL"), ("repeated_uploads", "REPEATED_UPLOADS_SQL")])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert_same(getattr(file_profiles, job)(spark, sf001), duck(sf001), getattr(file_profiles, sql))
