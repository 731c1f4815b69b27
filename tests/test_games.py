import pytest

from tabtally.plans import games
from tests.oracle import assert_same, duck

CASES = [
    ("winner_counts", games.WINNER_COUNTS_SQL),
    ("turns_mean", games.TURNS_MEAN_SQL),
    ("turns_total_by_winner", games.TURNS_TOTAL_BY_WINNER_SQL),
    ("turns_total_and_count_by_winner", games.TURNS_TOTAL_AND_COUNT_BY_WINNER_SQL),
    ("mean_white_rank_by_winner", games.MEAN_WHITE_RANK_BY_WINNER_SQL),
    ("mean_rating_change_by_opening", games.MEAN_RATING_CHANGE_BY_OPENING_SQL),
    ("top_white_players", games.TOP_WHITE_PLAYERS_SQL),
    ("top_openings_by_mean_turns", games.TOP_OPENINGS_BY_MEAN_TURNS_SQL),
    ("top_players_by_mean_rating_change", games.TOP_PLAYERS_BY_MEAN_RATING_CHANGE_SQL),
    ("select_winner_and_rank", games.SELECT_WINNER_AND_RANK_SQL),
    ("winner_counts_normalized", games.WINNER_COUNTS_NORMALIZED_SQL),
    ("winner_counts_distinct_games", games.WINNER_COUNTS_DISTINCT_GAMES_SQL),
    ("dedup_games", games.DEDUP_GAMES_SQL),
    ("games_column_profile", games.GAMES_COLUMN_PROFILE_SQL),
    ("save_game_summaries", games.SAVE_GAME_SUMMARIES_SQL),
    ("late_games_by_source_file", games.LATE_GAMES_BY_SOURCE_FILE_SQL),
    ("winner_spellings", games.WINNER_SPELLINGS_SQL),
    ("player_results", games.PLAYER_RESULTS_SQL),
    ("rated_share_by_opening", games.RATED_SHARE_BY_OPENING_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_games_job_matches_sql(spark, sf001, name, sql):
    df = getattr(games, name)(spark, sf001)
    assert_same(df, duck(sf001), sql, ordered=" LIMIT " in sql)


def test_top_white_players_is_a_prefix_of_the_ranking(spark, sf001):
    rows = games.top_white_players(spark, sf001).collect()
    assert "grey_falcon_77" in [r["white_player"] for r in rows]
    assert [r["top"] for r in rows] == sorted((r["top"] for r in rows), reverse=True)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = duck(sf001).sql("SELECT COUNT(DISTINCT white_player) FROM games").fetchall()[0][0]
    est = games.approx_distinct_white_players(spark, sf001).collect()[0]["distinct_players"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_within_bounds(spark, sf001):
    con = duck(sf001)
    n = con.sql("SELECT COUNT(*) FROM games").fetchall()[0][0]
    exact = dict(con.sql("SELECT white_player, COUNT(*) FROM games GROUP BY 1").fetchall())
    ranked = sorted(exact.values(), reverse=True)
    twentieth = ranked[19]
    got = {r["white_player"]: r["top_estimate"] for r in games.approx_top_white_players(spark, sf001).collect()}
    assert 0 < len(got) <= 20
    assert "grey_falcon_77" in got
    for handle, est in got.items():
        assert abs(est - exact[handle]) <= 0.001 * n
        assert exact[handle] >= twentieth - 0.002 * n
    for handle, count in exact.items():
        if count > twentieth + 0.002 * n:
            assert handle in got


def test_dedup_keeps_one_row_per_game(spark, sf001):
    df = games.dedup_games(spark, sf001)
    distinct = duck(sf001).sql("SELECT COUNT(DISTINCT game_id) FROM games").fetchall()[0][0]
    assert df.count() == distinct == df.select("game_id").distinct().count()


def test_save_game_summaries_first_save_wins(spark, sf001):
    from tabtally.session import new_folder
    from tabtally.sources.results import ResultStore

    folder = new_folder(spark, "store")
    store = ResultStore.open(spark, "games_first_save", folder)
    games.save_game_summaries(spark, sf001, store)
    before = store.read("gameswinnercount").collect()
    games.save_game_summaries(spark, sf001, store)
    assert store.read("gameswinnercount").collect() == before
    assert store.read("gamesturnsave").collect()[0][0] == "Ave"
    top = store.read("gameswhite_playertop").collect()
    assert "grey_falcon_77" in [r[0] for r in top]
    assert [int(r[1]) for r in top] == sorted((int(r[1]) for r in top), reverse=True)
