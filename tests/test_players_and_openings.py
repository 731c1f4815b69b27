"""Player strengths, retention and shared openings (games made up for the tests)."""

import datetime
from collections import Counter

import numpy as np
import pytest

from tabtally.plans import openings, players
from tabtally.sources.tables import games
from tests.oracle import assert_same, duck


def solved(rows):
    """The strengths by Newton's method on a dense matrix."""
    names = sorted({name for white, black, _ in rows for name in (white, black)})
    white, black = (np.array([names.index(row[side]) for row in rows]) for side in (0, 1))
    score, rating, eye = np.array([row[2] for row in rows]), np.zeros(len(names)), np.eye(len(names))
    ends = eye[white] - eye[black]
    for _ in range(50):
        expected = 1 / (1 + 10.0 ** -(ends @ rating))
        slope = np.log(10) * ends.T @ (score - expected) - rating
        rating += np.linalg.solve(eye + np.log(10) ** 2 * (ends.T * (expected * (1 - expected))) @ ends, slope) / 2 ** (abs(slope).max() > 1)
    assert abs(slope).max() < 1e-9
    return dict(zip(names, 1500 + 400 * rating, strict=True))


SCORES = {"white": 1.0, "black": 0.0, "draw": 0.5}


def decided(rows):
    return [
        (white, black, SCORES[winner.strip(" ").lower()])
        for _, white, black, winner in set(rows)
        if None not in (white, black, winner) and white != black and winner.strip(" ").lower() in SCORES
    ]


def test_strengths_are_within_a_point_of_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    skill = rng.normal(0, 1, 40)
    rows = []
    for at in range(600):
        a, b = (0, rng.integers(1, 40)) if at % 3 else rng.choice(40, 2, replace=False)
        won = rng.random() < 1 / (1 + 10 ** (skill[b] - skill[a]))
        rows.append((at, f"p{a}", f"p{b}", ["black", " White ", "draw"][2 if at % 7 == 0 else int(won)]))
    rows += [(1000 + at, "always", "Never", "white") for at in range(300)]  # a pair apart from all others
    rows += [*rows[:50], (2000, "p1", None, "white"), (2001, "p1", "p1", "white"), (2002, "p1", "p2", "?"), (2003, "p1", "p2", None)]
    table = spark.createDataFrame(rows, "game_id long, white_player string, black_player string, winner string")
    found, expected = players.player_strengths(table).collect(), solved(decided(rows))
    assert {row["player"]: row["strength"] for row in found} == pytest.approx(expected, abs=1)
    assert {row["player"]: row["games"] for row in found} == Counter(name for white, black, _ in decided(rows) for name in (white, black))
    assert np.mean([row["strength"] for row in found]) == pytest.approx(1500, abs=1e-6)
    assert players.player_strengths(table.limit(0)).count() == 0


def test_steps_do_not_move_handles(spark, monkeypatch):
    tables, written = [], players._written
    monkeypatch.setattr(players, "_written", lambda df: tables.append(df) or written(df))
    table = spark.createDataFrame([(1, "a", "b", "white"), (2, "b", "c", "draw")], "game_id long, white_player string, black_player string, winner string")
    assert {row["player"] for row in players.player_strengths(table).collect()} == {"a", "b", "c"}
    steps = [df for df in tables if "turn" in df.columns]
    assert steps and not [df for df in steps if "string" in dict(df.dtypes).values()]


def test_strengths_of_all_players(spark, sf001):
    rows = [tuple(row) for row in games(spark, sf001).select("game_id", "white_player", "black_player", "winner").collect()]
    found = {row["player"]: row["strength"] for row in players.fit_player_strengths(spark, sf001).collect()}
    assert found == pytest.approx(solved(decided(rows)), abs=1)


def test_retention_matches_sql(spark, sf001):
    assert_same(players.player_retention_by_month(spark, sf001), duck(sf001), players.PLAYER_RETENTION_BY_MONTH_SQL)


def test_retention_sizes_add_up_to_the_players(spark, tmp_path):
    day = lambda month: datetime.datetime(2024, month, 28, 23, 59)
    rows = [(1, "a", "b", day(1)), (2, "b", "a", day(3)), (3, "c", None, day(3)), (4, "A", "c", day(5)), (4, "A", "c", day(5))]
    schema = "game_id long, white_player string, black_player string, played_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/games.parquet")
    found = {(str(row[0]), row[1]): row[2] for row in players.player_retention_by_month(spark, str(tmp_path)).collect()}
    assert found == {("2024-01-01", 0): 2, ("2024-01-01", 2): 2, ("2024-03-01", 0): 1, ("2024-03-01", 2): 1, ("2024-05-01", 0): 1}


def test_shared_openings_equal_counting_every_prefix(spark, many_ranges):
    lines = ["e4 e5 Nf3", "e4 e5", "e4  e5 Nf3 ", "e4", "e4 e6", "e4\te5", "e4+ e5", "d4 d5", "c4 x y z", "c4 x y q", "", " ", "e44 e5", *[" ".join(f"m{at}" for at in range(300))] * 2]
    winners = ["white", " BLACK ", "draw", None, "?"]
    rows = [(at, winners[at % 5], line) for at, line in enumerate(lines)]
    counts = {}
    for _, winner, line in rows:
        moves = [move for move in line.split(" ") if move]
        for plies in range(1, len(moves) + 1):
            counts.setdefault((" ".join(moves[:plies]), plies), []).append((winner or "").strip(" ").lower())
    expected = {(*key, len(own), *(own.count(outcome) for outcome in ("white", "black", "draw"))) for key, own in counts.items() if len(own) > 1}
    table = spark.createDataFrame([*rows, rows[0]], "game_id long, winner string, moves string").repartition(7)
    found = openings.shared_openings(table).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert openings.shared_openings(table.limit(0)).count() == 0


def test_openings_match_sql(spark, sf001):
    assert_same(openings.opening_explorer(spark, sf001), duck(sf001), openings.OPENING_EXPLORER_SQL)
