"""Streaming jobs on small landed files (invented games and upload lines, made up for the tests).

Each stream runs to the end of the landed files, stops, and runs again on the same checkpoint
after more files land; the final result must equal the batch job over everything.
"""

import datetime as dt

from pyspark.sql import functions as F

from tabtally import top_values, value_counts
from tabtally.plans.uploads import ACCEPTED_COLUMNS, accepted_lines, accepted_table
from tabtally.session import new_folder
from tabtally.sources.tables import GAMES_SCHEMA, UPLOAD_LINES_SCHEMA
from tabtally.sources.uploads import file_headers
from tabtally.streaming import games as sg
from tabtally.streaming import uploads as su

T0 = dt.datetime(2025, 1, 1)


def game(i, winner, player):
    at = T0 + dt.timedelta(minutes=i)
    return (i, 30 + i, winner, 1500 + i, 1400, player, "opp", True, 5, "Harbor Gambit", "e4 e5", at, at, "f.csv")


ARRIVALS = [
    [game(1, "white", "p1"), game(2, "black", "p2"), game(3, "white", "p1"), game(1, "white", "p1")],
    [game(4, "draw", "p3"), game(5, None, "p1"), game(2, "black", "p2"), game(6, "White", "p2")],
]


def run_arrivals(spark, start):
    landing, target, checkpoint = (new_folder(spark, n) for n in ("landing", "target", "checkpoint"))
    for rows in ARRIVALS:
        spark.createDataFrame(rows, GAMES_SCHEMA).write.mode("append").parquet(landing)
        start(sg.read_games_stream(spark, landing, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    start(sg.read_games_stream(spark, landing), target, checkpoint).awaitTermination()
    return target


def everything(spark):
    return spark.createDataFrame([r for rows in ARRIVALS for r in rows], GAMES_SCHEMA)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_winner_counts_resume_without_double_counting(spark):
    target = run_arrivals(spark, sg.stream_winner_counts)
    assert rows_of(spark.read.parquet(target)) == rows_of(value_counts(everything(spark), "winner"))


def test_mean_rank_stream(spark):
    target = run_arrivals(spark, sg.stream_mean_rank_by_winner)
    got = {r["winner"]: r["aveonwhite_rank"] for r in spark.read.parquet(target).collect()}
    assert got == {"white": 1501, "black": 1502, "draw": 1504, None: 1505, "White": 1506}


def test_top_players_stream(spark):
    target = run_arrivals(spark, sg.stream_top_white_players)
    got = [tuple(r) for r in spark.read.parquet(target).orderBy(F.desc("top"), "white_player").collect()]
    assert got == [tuple(r) for r in top_values(everything(spark), "white_player").collect()]


def test_dedup_stream_keeps_each_game_once(spark):
    target = run_arrivals(spark, sg.stream_dedup_games)
    out = spark.read.parquet(target)
    assert out.count() == out.select("game_id").distinct().count() == 6


def upload_file(name, body):
    return [(name, i + 1, line) for i, line in enumerate(body)]


HEADER = "id,turns,winner,white_rank,black_rank,white_player,opening"
FILES = [
    upload_file("a.csv", [HEADER, "1,30,white,1500,1400,p1,Harbor", "2,x,black,1,1,p2,Harbor", ""]),
    upload_file("b.csv", [HEADER + "\r", "1,31,draw,1600,1500,p3,\"Quarry, Main\"\r", HEADER + "\r"]),
]


def test_ingest_stream_equals_batch(spark):
    landing, target, checkpoint = (new_folder(spark, n) for n in ("landing", "target", "checkpoint"))
    for rows in FILES:
        spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        su.stream_ingest(su.read_upload_stream(spark, landing), target, checkpoint).awaitTermination()
    su.stream_ingest(su.read_upload_stream(spark, landing), target, checkpoint).awaitTermination()
    lines = spark.createDataFrame([r for rows in FILES for r in rows], UPLOAD_LINES_SCHEMA)
    expected = accepted_lines(lines, file_headers(lines))
    assert rows_of(accepted_table(spark, target)) == rows_of(expected.select(*ACCEPTED_COLUMNS))
    assert [r["opening"] for r in accepted_table(spark, target).filter("file_name = 'b.csv'").collect()] == [
        "Quarry, Main"
    ]


def test_file_counts_stream(spark):
    landing, target, checkpoint = (new_folder(spark, n) for n in ("landing", "target", "checkpoint"))
    for rows in FILES:
        spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        su.stream_file_winner_counts(su.read_upload_stream(spark, landing), target, checkpoint).awaitTermination()
    got = rows_of(su.file_counts_table(spark, target))
    assert got == rows_of_list([("a.csv", "white", 1), ("a.csv", "black", 1), ("a.csv", None, 1), ("b.csv", "draw", 1)])


def rows_of_list(rows):
    return sorted(rows, key=str)


def test_top_stream_replaces_leaders_across_batches(spark):
    batches = [
        [game(1, "white", "p1"), game(2, "white", "p1"), game(3, "white", "p2")],
        [game(4, "white", "p3"), game(5, "white", "p3"), game(6, "white", "p3")],
        [game(7, "white", "p2"), game(8, "white", "p2"), game(9, "white", None), game(10, "white", None)],
    ]
    landing, target, checkpoint = (new_folder(spark, n) for n in ("landing", "target", "checkpoint"))
    for rows in batches:
        spark.createDataFrame(rows, GAMES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        sg.stream_top_white_players(sg.read_games_stream(spark, landing), target, checkpoint, k=2).awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(target).orderBy(F.desc("top"), "white_player").collect()]
    assert got == [("p2", 3), ("p3", 3)]


def test_copies_are_dropped_inside_each_task(spark):
    hot = [game(7, "white", "p1")] * 50
    rows = hot + [game(i, "black", "p2") for i in range(100, 110)] + [game(100, "black", "p2")]
    df = spark.createDataFrame(rows, GAMES_SCHEMA).coalesce(1)
    out = sg.drop_copies_in_task(df)
    got = sorted(r["game_id"] for r in out.collect())
    assert got == [7] + list(range(100, 110))
    spread = spark.createDataFrame(rows, GAMES_SCHEMA).repartition(3)
    assert sg.drop_copies_in_task(spread).select("game_id").distinct().count() == 11
    assert sg.drop_copies_in_task(spread).count() <= 3 * 11
