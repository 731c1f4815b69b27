"""Uploads survive changed task layouts, overflowing cells and interrupted runs."""

import re

import pytest

from tabtally.operators import joins
from tabtally.operators.joins import sized_join
from tabtally.plans import uploads
from tabtally.session import new_folder
from tabtally.sources import csv
from tabtally.sources import uploads as upload_sources
from tabtally.sources.tables import upload_lines
from tabtally.sources.uploads import file_headers

HEADER = "id,turns,winner,white_rank,black_rank,white_player,opening"
LARGEST = 2**63 - 1


def lines_of(spark, files):
    rows = [(name, at, line) for name, lines in files.items() for at, line in enumerate([HEADER, *lines])]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_plain_scan_keeps_every_file_when_tasks_are_packed_anew(spark, tmp_path, monkeypatch):
    for n in range(12):
        (tmp_path / f"f{n}.csv").write_text("\n".join([HEADER, *(f"{i},{n},white,1,2,a,b" for i in range(50))]))
    first_lines = csv.first_lines

    def then_repack(lines):
        found = first_lines(lines)
        spark.conf.set("spark.sql.files.minPartitionNum", "12")
        return found

    monkeypatch.setattr(csv, "first_lines", then_repack)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert csv.scan_csv(spark, str(tmp_path), dialect="plain").count() == 600
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_overflowing_cells_fail_no_other_file(spark):
    lines = lines_of(spark, {
        "large": [f"1,{LARGEST},white,{LARGEST},1,a,b"] * 2,
        "invalid": [f"1,{LARGEST},white,{LARGEST},1,a,b"] * 2 + ["1,x,white,x,1,a,b"],
        "plain": ["1,3,white,5,1,a,b", "2,4,white,6,1,a,b"],
    })
    headers = file_headers(lines)
    summary = {row["file_name"]: (row["ave"], row["first_invalid_line_no"]) for row in uploads.turns_summary(lines, headers).collect()}
    assert summary == {"large": (LARGEST, None), "invalid": (None, 3), "plain": (3, None)}
    means = uploads.per_file_means(uploads.plain_reading(lines, headers), "winner", "white_rank", "ave")
    assert {row["file_name"]: row["ave"] for row in means.collect()} == {"large": LARGEST, "plain": 5}


@pytest.mark.parametrize("cell,accepted,rejected", [("3", 1, 0), ("x", 0, 1)])
def test_ingest_ignores_unlisted_runs_and_gives_empty_tables(spark, cell, accepted, rejected):
    target, lines = new_folder(spark, "ingest"), lines_of(spark, {"a": [f"1,{cell},white,1,2,a,b"]})
    counts = lambda: (uploads.accepted_table(spark, target).count(), uploads.quarantine_table(spark, target).count())
    assert counts() == (0, 0)
    other = new_folder(spark, "ingest")
    uploads.ingest_uploads(lines, other)
    # A run that stopped before it listed its files.
    spark.read.parquet(f"{other}/rows").write.partitionBy("run", "status").parquet(f"{target}/rows")
    assert counts() == (0, 0)
    for _ in range(2):
        uploads.ingest_uploads(lines, target)
        assert counts() == (accepted, rejected)


def test_unreadable_list_of_files_is_an_error(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "part-0.parquet").write_text("damaged for this test")
    with pytest.raises(Exception, match="(?i)parquet"):
        uploads.ingest_uploads(lines_of(spark, {"a": []}), str(tmp_path))


def test_one_run_yields_the_means_and_the_failed_files(spark, sf001):
    jobs = [
        (uploads.file_turns_mean, uploads.file_turns_mean_failures),
        (uploads.file_rank_mean_by_winner, uploads.file_rank_mean_failures),
    ]
    for means, listed in jobs:
        folder = new_folder(spark, "failures")
        valid = {row["file_name"] for row in means(spark, sf001, folder).collect()}
        failed = set(spark.read.parquet(folder).select("file_name", "first_invalid_line_no").collect())
        assert failed == set(listed(spark, sf001).collect())
        assert failed and not valid & {row["file_name"] for row in failed}


def test_first_line_numbers_do_not_read_the_text(spark, sf001, monkeypatch):
    plans = []
    monkeypatch.setattr(upload_sources, "materialize", lambda df: plans.append(df) or df)
    upload_sources.first_numbers(upload_lines(spark, sf001))
    scans = re.findall(r"ReadSchema: (.*)", plans[0]._jdf.queryExecution().explainString(plans[0]._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert scans == ["struct<file_name:string,line_no:bigint>"]


def test_large_files_are_split_by_their_size(spark, monkeypatch):
    lines = spark.range(1000).selectExpr("if(id < 900, 'hot', concat('f', id % 20)) AS file_name", "id AS line_no")
    files = lines.groupBy("file_name").count()
    placed = lambda size: sized_join(lines, files, "file_name", "inner", "count", size)
    expected = sorted(lines.join(files, "file_name").collect())
    for size in (50, 100, 10_000):
        assert sorted(placed(size).select("file_name", "line_no", "count").collect()) == expected
    copied, copies = [], joins._copies
    monkeypatch.setattr(joins, "_copies", lambda small, buckets: copied.append(copies(small, buckets)) or copied[-1])
    for size in (100, 300):
        placed(size)
    buckets = [{row["file_name"]: row["count"] for row in df.groupBy("file_name").count().collect()} for df in copied]
    assert [found.pop("hot") for found in buckets] == [9, 3]
    assert all(set(found.values()) == {1} for found in buckets)
