"""Semantics of the operators on small rows built by the tests (invented chess games)."""

import os

import pytest
from pyspark.sql import functions as F

from tabtally import (
    cast_integer,
    column_mean,
    drop_header_rows,
    list_columns,
    mean_by_key,
    select_columns,
    sum_by_key,
    sum_with_count,
    top_by_mean,
    top_values,
    value_counts,
)
from tabtally.sources.csv import read_lines, scan_csv

# Invented games in the upload layout, made up for these tests.
MATCHES = """id,turns,winner,white_rank,black_rank
1,30,white,1500,1400
2,31,white,1601,1450
3,30,black,1200,1700
4,9,draw,1000,1001
5,31,white,1550,1300
6,30,black,1301,1800
"""


def write(tmp_path, name, text):
    path = os.path.join(str(tmp_path), name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


@pytest.fixture(params=["csv", "plain"])
def matches(request, spark, tmp_path):
    return scan_csv(spark, write(tmp_path, "matches.csv", MATCHES), request.param)


def as_dict(df):
    return {tuple(r)[0]: tuple(r)[1:] if len(r) > 2 else r[1] for r in df.collect()}


def test_counts_means_and_rankings(matches):
    assert as_dict(value_counts(matches, "winner")) == {"white": 3, "black": 2, "draw": 1}
    assert column_mean(matches, "turns").collect()[0]["ave"] == 26
    assert as_dict(sum_with_count(matches, "winner", "turns")) == {"white": (92, 3), "black": (60, 2), "draw": (9, 1)}
    assert as_dict(sum_by_key(matches, 2, 1)) == {"white": 92, "black": 60, "draw": 9}
    assert as_dict(mean_by_key(matches, "winner", "white_rank")) == {"white": 1550, "black": 1250, "draw": 1000}
    assert [tuple(r) for r in top_values(matches, "turns").collect()] == [("30", 3), ("31", 2), ("9", 1)]
    # Ranking uses the truncated mean: black (30) and white (30.67 -> 30) tie and break by key.
    assert [tuple(r) for r in top_by_mean(matches, "winner", "turns").collect()] == [
        ("black", 30), ("white", 30), ("draw", 9)
    ]


def test_result_column_names(matches):
    assert mean_by_key(matches, 2, 3).columns == ["winner", "aveonwhite_rank"]
    assert top_by_mean(matches, 2, 1).columns == ["winner", "topaveonturns"]
    assert top_values(matches, 2).columns == ["winner", "top"]
    assert value_counts(matches, "id").columns == ["id", "count"]


def kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


def test_truncates_toward_zero(spark):
    assert column_mean(kv(spark, [("a", "-3"), ("a", "-4")]), "v").collect()[0][0] == -3
    assert column_mean(kv(spark, [("a", "-7"), ("a", "0")]), "v").collect()[0][0] == -3


def test_sums_are_64_bit(spark):
    df = kv(spark, [("a", "2147483647"), ("a", "2147483647")])
    assert column_mean(df, "v").collect()[0][0] == 2147483647
    assert sum_by_key(df, "k", "v").collect()[0]["total"] == 4294967294
    assert column_mean(kv(spark, [("a", "2147483648")]), "v").collect()[0][0] == 2147483648


def test_ties_break_by_key_with_null_last(spark):
    keys = [(f"k{i:02d}", "1") for i in range(25)] + [(None, "1")]
    top = [r["k"] for r in top_values(kv(spark, keys), "k").collect()]
    assert top == [f"k{i:02d}" for i in range(20)]
    assert [r["k"] for r in top_values(kv(spark, [("b", "1"), (None, "1"), ("a", "1")]), "k").collect()] == [
        "a", "b", None
    ]


def test_valid_integer_forms(spark):
    assert column_mean(kv(spark, [("a", "+7"), ("a", "007")]), "v").collect()[0][0] == 7
    assert column_mean(kv(spark, [("a", "-0")]), "v").collect()[0][0] == 0


@pytest.mark.parametrize("bad", [" 7", "7 ", "1.5", "1e3", "abc", "", None, "−7", "٣", "99999999999999999999"])
def test_invalid_integer_text_fails_the_job(spark, bad):
    df = kv(spark, [("a", "1"), ("a", bad)])
    with pytest.raises(Exception, match="integer"):
        column_mean(df, "v").collect()
    with pytest.raises(Exception, match="integer"):
        cast_integer(df, "v").count()


def test_exact_keys_and_null_key(spark):
    keys = [(k, "1") for k in ["a", "A", " a", "1", "01"]]
    assert value_counts(kv(spark, keys), "k").count() == 5
    df = spark.createDataFrame([(None, 1), (None, 4), ("x", 3)], "k string, v int")
    assert as_dict(mean_by_key(df, "k", "v")) == {None: 2, "x": 3}


def test_null_integral_measure_fails(spark):
    df = spark.createDataFrame([("a", 1), ("a", None)], "k string, v int")
    with pytest.raises(Exception, match="missing integer"):
        mean_by_key(df, "k", "v").collect()


def test_other_measure_types_are_refused(spark):
    df = spark.createDataFrame([("a", 1.5)], "k string, v double")
    with pytest.raises(TypeError):
        column_mean(df, "v")


def test_positions_are_bounds_checked(matches):
    with pytest.raises(ValueError):
        select_columns(matches, -1)
    with pytest.raises(ValueError):
        select_columns(matches, 5)
    assert select_columns(matches, 2, 2).columns == ["winner", "winner"]
    assert as_dict(mean_by_key(matches, 1, 1)) == {"30": 30, "31": 31, "9": 9}


def test_list_columns(matches):
    assert [tuple(r) for r in list_columns(matches).collect()] == [
        (0, "id"), (1, "turns"), (2, "winner"), (3, "white_rank"), (4, "black_rank")
    ]


# Lines under the header id,k,v, some malformed on purpose (made up for this test).
LINES = "id,k,v\n1,a,10\nid,k,v\nid,z,99\n2,,20\n3,\"x,y\",30\n\n4,b,\n5,c\n6,d,1,extra\n,e,5\n"


def test_plain_dialect(spark, tmp_path):
    df = scan_csv(spark, write(tmp_path, "lines.csv", LINES), "plain")
    got = sorted((tuple(r) for r in df.collect()), key=str)
    assert got == sorted([
        ("1", "a", "10"), ("2", "", "20"), ("3", "\"x", "y\""), ("", None, None), ("4", "b", None),
        ("5", "c", None), ("6", "d", "1"), ("", "e", "5"),
    ], key=str)


def test_csv_dialect_keeps_mid_file_headers_until_dropped(spark, tmp_path):
    df = scan_csv(spark, write(tmp_path, "lines.csv", LINES), "csv")
    rows = {tuple(r) for r in df.collect()}
    assert ("id", "k", "v") in rows and ("id", "z", "99") in rows
    assert ("3", "x,y", "30") in rows and ("2", None, "20") in rows and (None, "e", "5") in rows
    assert ("4", "b", None) in rows and ("5", "c", None) in rows and ("6", "d", "1") in rows
    dropped = {tuple(r) for r in drop_header_rows(df).collect()}
    assert rows - dropped == {("id", "k", "v"), ("id", "z", "99")}
    assert (None, "e", "5") in dropped


def test_header_only_file(spark, tmp_path):
    for dialect in ("csv", "plain"):
        df = scan_csv(spark, write(tmp_path, "h.csv", "id,k,v\n"), dialect)
        assert value_counts(df, "k").count() == 0
        assert [tuple(r) for r in column_mean(df, "v").collect()] == [(None,)]


def test_empty_file_has_no_columns(spark, tmp_path):
    path = write(tmp_path, "empty.csv", "")
    for dialect in ("csv", "plain"):
        with pytest.raises(ValueError):
            scan_csv(spark, path, dialect)


def test_header_names(spark, tmp_path):
    path = write(tmp_path, "names.csv", "a,a,,b.c\n1,2,3,4\n")
    assert scan_csv(spark, path, "csv").columns == ["a0", "a1", "_c2", "b.c"]
    assert scan_csv(spark, path, "plain").columns == ["a0", "a1", "_c2", "b.c"]


def test_crlf_lines_and_first_line_detection(spark, tmp_path):
    path = write(tmp_path, "crlf.csv", "id,k,v\r\n1,a,10\r\n2,b,20\r\n")
    lines = read_lines(spark, path)
    first = lines.orderBy("line_no").first()
    assert first["line"] == "id,k,v"
    plain = scan_csv(spark, path, "plain").orderBy("id")
    assert [tuple(r) for r in plain.collect()] == [("1", "a", "10"), ("2", "b", "20")]
    assert plain.filter(F.col("v").endswith("\r")).count() == 0


def test_first_line_found_when_files_split_across_tasks(spark, tmp_path):
    # Invented rows, made up for the test: two files, one long enough to be split many times.
    folder = tmp_path / "uploads"
    folder.mkdir()
    body = "".join(f"{i},{i % 7},{'white' if i % 2 else 'black'}\n" for i in range(1, 400))
    (folder / "a.csv").write_text("id,turns,winner\n" + body + "id,turns,winner\n")
    (folder / "b.csv").write_text("id,turns,winner\n1,5,draw\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = read_lines(spark, str(folder / "*.csv"))
        assert lines.rdd.getNumPartitions() > 4
        df = scan_csv(spark, str(folder / "*.csv"), "plain")
        assert df.columns == ["id", "turns", "winner"]
        assert df.count() == 400
        assert df.filter("id = 'id'").count() == 0
        counts = {r["winner"]: r["count"] for r in value_counts(df, "winner").collect()}
        assert counts == {"white": 200, "black": 199, "draw": 1}
        quoted = scan_csv(spark, str(folder / "*.csv"), "csv")
        assert quoted.count() == 401
        assert drop_header_rows(quoted).count() == 400
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
