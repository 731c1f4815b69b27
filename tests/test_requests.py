"""The five requests by name over a small file of invented games (made up for the test)."""

import os

import pytest

from tabtally.plans.requests import answer, request_name, save_request
from tabtally.session import new_folder
from tabtally.sources.csv import scan_csv
from tabtally.sources.results import ResultStore

MATCHES = """id,turns,winner,white_rank,black_rank
1,30,white,1500,1400
2,31,white,1601,1450
3,30,black,1200,1700
4,9,draw,1000,1001
5,31,white,1550,1300
6,30,black,1301,1800
"""


@pytest.fixture()
def matches(spark, tmp_path):
    path = os.path.join(str(tmp_path), "matches.csv")
    with open(path, "w") as f:
        f.write(MATCHES)
    return path, scan_csv(spark, path, "plain")


def test_answers(matches):
    _, df = matches
    assert sorted(tuple(r) for r in answer(df, "count", 2).collect()) == [("black", 2), ("draw", 1), ("white", 3)]
    assert answer(df, "ave", 1).collect()[0][0] == 26
    assert dict(tuple(r) for r in answer(df, "ave", 2, 3).collect()) == {"white": 1550, "black": 1250, "draw": 1000}
    assert [tuple(r) for r in answer(df, "top", 1).collect()] == [("30", 3), ("31", 2), ("9", 1)]
    assert [tuple(r) for r in answer(df, "topave", 2, 1).collect()] == [("black", 30), ("white", 30), ("draw", 9)]


@pytest.mark.parametrize("op,key,value", [("count", 2, 3), ("top", 1, 2), ("topave", 2, None), ("sum", 1, None)])
def test_bad_requests_raise(matches, op, key, value):
    with pytest.raises(ValueError):
        answer(matches[1], op, key, value)


def test_bad_positions_raise(matches):
    with pytest.raises(ValueError):
        answer(matches[1], "count", 5)


def test_names(matches):
    path, df = matches
    assert request_name(path, df, "count", 2) == "matcheswinnercount"
    assert request_name(path, df, "ave", 1) == "matchesturnsave"
    assert request_name(path, df, "ave", 2, 1) == "matcheswinneraveonturns"
    assert request_name(path, df, "top", 2) == "matcheswinnertop"
    assert request_name(path, df, "topave", 2, 3) == "matcheswinnertopaveonwhite_rank"
    assert request_name("/x/Club 7.2024.csv", df, "count", 2) == "club_7winnercount"


def test_save_request(spark, matches):
    path, df = matches
    folder = new_folder(spark, "store")
    store = ResultStore.open(spark, "requests_" + folder.rsplit("-", 1)[1], folder)
    assert save_request(store, path, df, "ave", 1) == "matchesturnsave"
    assert save_request(store, path, df, "count", 0) == "matchesidcount"
    listing = sorted(tuple(r) for r in store.list().collect())
    assert listing == [("matchesidcount", "id_key", "count"), ("matchesturnsave", "turns", "ave")]
    assert [tuple(r) for r in store.read("matchesturnsave").collect()] == [("Ave", "26")]


def test_file_stem_uses_the_last_path_component(spark):
    from pyspark.sql import functions as F

    from tabtally.functions.names import file_stem

    df = spark.createDataFrame([("file:/data/v1.2/club7.2024.csv",), ("club7.csv",), ("noext",)], "f string")
    assert [r[0] for r in df.select(file_stem(F.col("f"))).collect()] == ["club7", "club7", "noext"]


def test_answer_per_file(spark):
    from tabtally.sources.tables import UPLOAD_LINES_SCHEMA
    from tabtally.sources.uploads import file_headers, plain_reading

    header = "id,turns,winner,white_rank,black_rank,white_player,opening"
    rows = [("a.csv", 1, header), ("a.csv", 2, "1,30,white,1500,1400,p1,x"), ("a.csv", 3, "2,31,white,1600,1400,p2,x"),
            ("b.csv", 1, header), ("b.csv", 2, "1,9,draw,1000,1001,p1,y")]
    lines = spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA)
    plain = plain_reading(lines, file_headers(lines))
    got = sorted(tuple(r) for r in answer(plain, "ave", "winner", "white_rank", by=["file_name"]).collect())
    assert got == [("a.csv", "white", 1550), ("b.csv", "draw", 1000)]
    means = sorted(tuple(r) for r in answer(plain, "ave", "turns", by=["file_name"]).collect())
    assert means == [("a.csv", 30), ("b.csv", 9)]
