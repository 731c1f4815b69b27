from collections import Counter

import pytest

from tabtally.plans import uploads
from tests import brute
from tests.oracle import assert_same, duck

SQL_CASES = [
    ("scan_uploads_plain", uploads.SCAN_UPLOADS_PLAIN_SQL),
    ("file_columns", uploads.FILE_COLUMNS_SQL),
    ("result_names", uploads.RESULT_NAMES_SQL),
    ("file_winner_counts", uploads.FILE_WINNER_COUNTS_SQL),
    ("file_top_white_players", uploads.FILE_TOP_WHITE_PLAYERS_SQL),
    ("file_turns_mean", uploads.FILE_TURNS_MEAN_SQL),
    ("file_rank_mean_by_winner", uploads.FILE_RANK_MEAN_BY_WINNER_SQL),
    ("file_top_players_by_mean_rank", uploads.FILE_TOP_PLAYERS_BY_MEAN_RANK_SQL),
    ("result_name_collisions", uploads.RESULT_NAME_COLLISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_upload_job_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(uploads, name)(spark, sf001), duck(sf001), sql)


def _spark_rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_quoted_scan_matches_python_csv(spark, sf001):
    cols = ("file_name", "line_no") + brute.COLUMNS
    expected = sorted(
        (f, n) + tuple(cells[c] for c in brute.COLUMNS)
        for f, n, _, kind, cells in brute.classified(sf001)
        if kind not in ("first", "blank")
    )
    got = _spark_rows(uploads.scan_uploads_quoted(spark, sf001), cols)
    assert got == expected


def test_drop_header_rows_removes_id_rows_only(spark, sf001):
    scan = uploads.scan_uploads_quoted(spark, sf001)
    dropped = uploads.drop_upload_header_rows(spark, sf001)
    assert dropped.count() == scan.count() - scan.filter("id = 'id'").count()
    assert dropped.filter("id IS NULL").count() == scan.filter("id IS NULL").count()


def test_file_checks_match_python(spark, sf001):
    counts = Counter()
    totals = Counter()
    for f, _, _, kind, _ in brute.classified(sf001):
        counts[(f, kind)] += 1
        totals[f] += 1
    got = {r["file_name"]: r for r in uploads.upload_file_checks(spark, sf001).collect()}
    assert set(got) == set(totals)
    for f, r in got.items():
        assert r["lines"] == totals[f]
        assert r["header_lines"] == counts[(f, "header")]
        assert r["blank_lines"] == counts[(f, "blank")]
        assert r["rejected_lines"] == counts[(f, "rejected")]
        assert r["accepted_lines"] == counts[(f, "accepted")]
        assert r["lines"] == 1 + r["header_lines"] + r["blank_lines"] + r["rejected_lines"] + r["accepted_lines"]


def test_rejects_and_ingest_match_python(spark, sf001):
    rows = list(brute.classified(sf001))
    rejected = sorted((f, n, line) for f, n, line, kind, _ in rows if kind == "rejected")
    got = uploads.upload_rejects(spark, sf001)
    assert _spark_rows(got, ("file_name", "line_no", "line")) == rejected
    assert got.filter("reason IS NULL").count() == 0
    accepted = sorted(
        (f, n) + tuple(int(c[k]) if k in brute.INTS else c[k] for k in brute.COLUMNS)
        for f, n, _, kind, c in rows
        if kind == "accepted"
    )
    ingested = uploads.ingest_upload_files(spark, sf001)
    assert _spark_rows(ingested, uploads.ACCEPTED_COLUMNS) == accepted


def test_ingest_rerun_adds_nothing(spark, sf001):
    from tabtally.session import new_folder
    from tabtally.sources.tables import upload_lines

    target = new_folder(spark, "ingest")
    uploads.ingest_uploads(upload_lines(spark, sf001), target)
    first = (uploads.accepted_table(spark, target).count(), uploads.quarantine_table(spark, target).count())
    uploads.ingest_uploads(upload_lines(spark, sf001), target)
    assert (uploads.accepted_table(spark, target).count(), uploads.quarantine_table(spark, target).count()) == first


def test_all_uploads_summaries_match_python(spark, sf001):
    acc = [c for _, _, _, kind, c in brute.classified(sf001) if kind == "accepted"]
    sums, ns = Counter(), Counter()
    for c in acc:
        sums[c["winner"]] += int(c["white_rank"])
        ns[c["winner"]] += 1
    expected = {k: int(sums[k] / ns[k]) if sums[k] >= 0 else -((-sums[k]) // ns[k]) for k in ns}
    got = {r["winner"]: r["aveonwhite_rank"] for r in uploads.mean_rank_by_winner_all_uploads(spark, sf001).collect()}
    assert got == expected
    freq = Counter(c["white_player"] for c in acc)
    ranking = sorted(freq.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:20]
    top = [(r["white_player"], r["top"]) for r in uploads.top_white_players_all_uploads(spark, sf001).collect()]
    assert top == ranking


def test_cast_upload_turns_fails_on_invalid_cells(spark, sf001):
    with pytest.raises(Exception, match="invalid integer text"):
        uploads.cast_upload_turns(spark, sf001).collect()


def test_turns_failures_name_first_bad_line(spark, sf001):
    plain = duck(sf001).sql(uploads.PLAIN_READING_SQL).fetchall()
    first_bad = {}
    for f, n, _id, turns, *_ in plain:
        if not brute.valid_int(turns):
            first_bad[f] = min(n, first_bad.get(f, n))
    failures = uploads.file_turns_mean_failures(spark, sf001).collect()
    got = {r["file_name"]: r["first_invalid_line_no"] for r in failures}
    assert got == first_bad


def test_save_file_winner_counts_lists_each_name_once(spark, sf001):
    listing = uploads.save_file_winner_counts(spark, sf001)
    assert_same(listing, duck(sf001), uploads.SAVE_FILE_WINNER_COUNTS_SQL)
    names = [r["name"] for r in listing.collect()]
    assert len(names) == len(set(names)) > 0
    assert all(r["value_column"] == "count" and r["key_column"] == "winner" for r in listing.collect())


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def shuffle_joins(spark):
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name,sql", [SQL_CASES[0], SQL_CASES[3], SQL_CASES[7]], ids=["plain", "counts", "top_mean"])
def test_shuffle_join_path_with_split_hot_file(shuffle_joins, sf001, name, sql):
    df = getattr(uploads, name)(shuffle_joins, sf001)
    assert_same(df, duck(sf001), sql)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in final
    assert "_salt" in final


def test_colliding_names_keep_the_smallest_file(spark, sf001):
    from pyspark.sql import functions as F

    from tabtally.session import new_folder
    from tabtally.sources.results import ResultStore

    folder = new_folder(spark, "store")
    store = ResultStore.open(spark, "collide_" + folder.rsplit("-", 1)[1], folder)
    uploads.save_file_winner_counts(spark, sf001, store)
    collisions = uploads.result_name_collisions(spark, sf001).collect()
    assert collisions
    counts = uploads.file_winner_counts(spark, sf001)
    for c in collisions:
        kept = counts.filter(F.col("file_name") == c["kept_file"]).collect()
        expected = sorted((r["winner"] or "", str(r["count"])) for r in kept)
        got = sorted((r[0] or "", r[1]) for r in store.read(c["name"]).collect())
        assert got == expected
