"""Physical plans: one scan, partial aggregation, bounded rankings, pruned columns, no Python."""

import pytest

from tabtally.plans import games, uploads


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    games.winner_counts, games.turns_mean, games.turns_total_by_winner,
    games.turns_total_and_count_by_winner, games.mean_white_rank_by_winner,
])
def test_summaries_are_one_scan_and_one_shuffle(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert p.count("FileScan") == 1
    assert "Join" not in p
    assert "partial_" in p
    assert "PythonUDF" not in p and "EvalPython" not in p


@pytest.mark.parametrize("job", [games.top_white_players, games.top_openings_by_mean_turns])
def test_global_rankings_are_bounded(spark, sf001, job):
    assert "TakeOrderedAndProject" in plan(job(spark, sf001))


def test_per_file_rankings_limit_before_the_shuffle(spark, sf001):
    p = plan(uploads.file_top_white_players(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_used_columns(spark, sf001):
    df = games.mean_white_rank_by_winner(spark, sf001)
    assert "ReadSchema: struct<winner:string,white_rank:int>" in plan(df)


def test_upload_lines_are_not_shuffled_by_file(spark, sf001):
    p = plan(uploads.upload_file_checks(spark, sf001))
    assert "BroadcastHashJoin" in p
    assert "Window" not in p


def test_broadcast_is_refused_above_the_limit(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(uploads.upload_file_checks(spark, sf001))
        assert "BroadcastHashJoin" not in p
        assert "_salt" in p
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_each_line_is_parsed_once(spark, sf001):
    rejects = plan(uploads.upload_rejects(spark, sf001))
    assert rejects.count("from_csv(") == 1
    no_headers = plan(uploads.drop_upload_header_rows(spark, sf001))
    assert no_headers.count("from_csv(") == 1
    plain = plan(uploads.file_winner_counts(spark, sf001))
    assert plain.count("split(") == 1
