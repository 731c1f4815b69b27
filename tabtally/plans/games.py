"""Summaries of the games table: the five requests on fixed columns, and related jobs.

Each job reads ``games`` with its declared schema; Parquet reads only the columns a job uses.
Repeated deliveries of a game count each time unless a job says otherwise. Keys are exact
text: case, spaces and Unicode count, and NULL is one key. Means are 64-bit sums divided by
row counts, truncated toward zero. Rankings keep 20 rows, ties broken by key ascending with
NULL last.

The ``*_SQL`` constants state what each job returns, in DuckDB's SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.functions.names import clean_name_text
from tabtally.operators.columns import select_columns
from tabtally.operators.dedup import dedup_by_key, distinct_counts
from tabtally.operators.profile import column_profile
from tabtally.operators.sketches import approx_distinct, approx_top
from tabtally.operators.summaries import (
    column_mean,
    mean_by_key,
    sum_by_key,
    sum_with_count,
    top_by_mean,
    top_values,
    value_counts,
)
from tabtally.session import new_folder
from tabtally.sources.results import ResultStore, result_rows
from tabtally.sources.tables import games

WINNER_COUNTS_SQL = 'SELECT winner, COUNT(*) AS "count" FROM games GROUP BY winner'


def winner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct winner value."""
    return value_counts(games(spark, data_dir), "winner")


TURNS_MEAN_SQL = "SELECT CAST(SUM(CAST(turns AS BIGINT)) // COUNT(*) AS BIGINT) AS ave FROM games"


def turns_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truncated integer mean of turns over all rows (one row; NULL when empty)."""
    return column_mean(games(spark, data_dir), "turns")


TURNS_TOTAL_BY_WINNER_SQL = "SELECT winner, CAST(SUM(turns) AS BIGINT) AS total FROM games GROUP BY winner"


def turns_total_by_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 64-bit sum of turns per winner value."""
    return sum_by_key(games(spark, data_dir), "winner", "turns")


TURNS_TOTAL_AND_COUNT_BY_WINNER_SQL = (
    'SELECT winner, CAST(SUM(turns) AS BIGINT) AS total, COUNT(*) AS "count" FROM games GROUP BY winner'
)


def turns_total_and_count_by_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per winner value, total turns and number of rows, from one aggregate."""
    return sum_with_count(games(spark, data_dir), "winner", "turns")


MEAN_WHITE_RANK_BY_WINNER_SQL = (
    "SELECT winner, CAST(SUM(CAST(white_rank AS BIGINT)) // COUNT(*) AS BIGINT) AS aveonwhite_rank "
    "FROM games GROUP BY winner"
)


def mean_white_rank_by_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated integer mean of white_rank per winner value."""
    return mean_by_key(games(spark, data_dir), "winner", "white_rank")


MEAN_RATING_CHANGE_BY_OPENING_SQL = (
    "SELECT opening, CAST(SUM(CAST(white_rating_change AS BIGINT)) // COUNT(*) AS BIGINT) "
    "AS aveonwhite_rating_change FROM games GROUP BY opening"
)


def mean_rating_change_by_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated integer mean of white_rating_change per opening (-3.5 becomes -3)."""
    return mean_by_key(games(spark, data_dir), "opening", "white_rating_change")


TOP_WHITE_PLAYERS_SQL = (
    "SELECT white_player, COUNT(*) AS top FROM games GROUP BY white_player "
    "ORDER BY top DESC, white_player ASC NULLS LAST LIMIT 20"
)


def top_white_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 handles that play white most often, with their counts."""
    return top_values(games(spark, data_dir), "white_player")


TOP_OPENINGS_BY_MEAN_TURNS_SQL = (
    "SELECT opening, CAST(SUM(CAST(turns AS BIGINT)) // COUNT(*) AS BIGINT) AS topaveonturns "
    "FROM games GROUP BY opening ORDER BY topaveonturns DESC, opening ASC NULLS LAST LIMIT 20"
)


def top_openings_by_mean_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 openings with the highest truncated mean of turns."""
    return top_by_mean(games(spark, data_dir), "opening", "turns")


TOP_PLAYERS_BY_MEAN_RATING_CHANGE_SQL = (
    "SELECT white_player, CAST(SUM(CAST(white_rating_change AS BIGINT)) // COUNT(*) AS BIGINT) "
    "AS topaveonwhite_rating_change FROM games GROUP BY white_player "
    "ORDER BY topaveonwhite_rating_change DESC, white_player ASC NULLS LAST LIMIT 20"
)


def top_players_by_mean_rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 white handles with the highest truncated mean rating change."""
    return top_by_mean(games(spark, data_dir), "white_player", "white_rating_change")


SELECT_WINNER_AND_RANK_SQL = "SELECT winner, white_rank FROM games"


def select_winner_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns 2 and 3 of games, picked by position with a bounds check."""
    return select_columns(games(spark, data_dir), 2, 3)


WINNER_COUNTS_NORMALIZED_SQL = (
    "SELECT lower(trim(winner, ' ')) AS winner, COUNT(*) AS \"count\" FROM games GROUP BY 1"
)


def winner_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per winner after trimming spaces and lower-casing (White, WHITE and white merge)."""
    g = games(spark, data_dir)
    return value_counts(g.select(F.lower(F.trim(F.col("winner"))).alias("winner")), "winner")


WINNER_COUNTS_DISTINCT_GAMES_SQL = (
    'SELECT winner, COUNT(DISTINCT game_id) AS "count" FROM games GROUP BY winner'
)


def winner_counts_distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct game_id values per winner value: repeated deliveries count once."""
    return distinct_counts(games(spark, data_dir), "winner", "game_id")


DEDUP_GAMES_SQL = "SELECT DISTINCT * FROM games"


def dedup_games(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write games with one row per game_id to ``out_dir`` and return the written table.

    Rows that share a game_id are repeated deliveries of one game, equal in every column, so
    whole-row de-duplication keeps exactly one row per game_id.
    """
    target = out_dir or new_folder(spark, "dedup_games")
    deduped = dedup_by_key(games(spark, data_dir), ["game_id"], copies_are_equal=True)
    deduped.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


GAMES_COLUMNS = (
    "game_id", "turns", "winner", "white_rank", "black_rank", "white_player", "black_player", "rated",
    "white_rating_change", "opening", "moves", "played_at", "loaded_at", "source_file",
)
GAMES_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS \"count\" FROM games GROUP BY 2"
    for c in GAMES_COLUMNS
)


def games_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts for every column of games in one pass."""
    return column_profile(games(spark, data_dir))


def approx_distinct_white_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct white handles (1% standard error)."""
    return approx_distinct(games(spark, data_dir), "white_player", name="distinct_players")


def approx_top_white_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 20 most frequent white handles, from one pass of a mergeable sketch."""
    return approx_top(games(spark, data_dir), "white_player", 20)


SUMMARY_REQUESTS = (
    # (request, key column, value column)
    ("count", "winner", None),
    ("ave", "turns", None),
    ("top", "white_player", None),
    ("aveon", "winner", "white_rank"),
    ("topaveon", "white_player", "white_rank"),
)
SAVE_GAME_SUMMARIES_SQL = (
    "SELECT * FROM (VALUES ('gameswinnercount', 'winner', 'count'), ('gamesturnsave', 'turns', 'ave'), "
    "('gameswhite_playertop', 'white_player', 'top'), "
    "('gameswinneraveonwhite_rank', 'winner', 'aveonwhite_rank'), "
    "('gameswhite_playertopaveonwhite_rank', 'white_player', 'topaveonwhite_rank')) "
    "t(name, key_column, value_column)"
)


def game_summaries(g: DataFrame) -> list[tuple[str, str, str, DataFrame]]:
    """The five requests over games as ``(name, key_column, value_column, result)``."""
    out = []
    for request, key, value in SUMMARY_REQUESTS:
        if request == "count":
            result, measure = value_counts(g, key), "count"
        elif request == "ave":
            result, measure = column_mean(g, key), "ave"
        elif request == "top":
            result, measure = top_values(g, key), "top"
        elif request == "aveon":
            result, measure = mean_by_key(g, key, value), f"aveon{value}"
        else:
            result, measure = top_by_mean(g, key, value), f"topaveon{value}"
        name = clean_name_text("games" + key + request + (value or ""))
        out.append((name, key, measure, result))
    return out


def save_game_summaries(spark: SparkSession, data_dir: str, store: ResultStore | None = None) -> DataFrame:
    """Save the five requests over games as named results (first save wins); return the listing.

    Each name can then be queried as a view ``id, key, value`` in the store's namespace.
    """
    if store is None:
        namespace = "results_" + new_folder(spark, "x").rsplit("-", 1)[1]
        store = ResultStore.open(spark, namespace, new_folder(spark, "store"))
    summaries = game_summaries(games(spark, data_dir))
    store.save_all(result_rows(result, name, key, measure) for name, key, measure, result in summaries)
    store.publish(name for name, *_ in summaries)
    return store.list()


LATE_GAMES_BY_SOURCE_FILE_SQL = (
    "SELECT source_file, COUNT(*) AS games, "
    "COUNT(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(played_at) > 86400000000) AS late_games, "
    "MAX((epoch_us(loaded_at) - epoch_us(played_at)) // 86400000000) AS max_delay_days "
    "FROM games GROUP BY source_file"
)


def late_games_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, rows loaded more than a day after the game, and the longest delay.

    The delay is measured in microseconds between ``played_at`` and ``loaded_at`` (both without
    time zone, so no zone rules shift it); whole days are truncated.
    """
    g = games(spark, data_dir)
    delay = F.timestamp_diff("MICROSECOND", F.col("played_at"), F.col("loaded_at"))
    day = 86_400_000_000
    return g.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(delay > day, 1)).alias("late_games"),
        F.max(F.call_function("div", delay, F.lit(day))).alias("max_delay_days"),
    )


WINNER_SPELLINGS_SQL = (
    "SELECT lower(trim(winner, ' ')) AS outcome, COUNT(DISTINCT winner) AS spellings, COUNT(*) AS \"rows\", "
    "COUNT(*) FILTER (WHERE winner <> lower(trim(winner, ' '))) AS variant_rows FROM games GROUP BY 1"
)


def winner_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outcome (winner trimmed and lower-cased): its distinct raw spellings, rows, and rows
    whose raw text differs from the outcome (case or space variants). NULL is one outcome.
    """
    g = games(spark, data_dir)
    outcome = F.lower(F.trim(F.col("winner")))
    return g.groupBy(outcome.alias("outcome")).agg(
        F.count_distinct("winner").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("winner") != outcome, 1)).alias("variant_rows"),
    )


PLAYER_RESULTS_SQL = (
    "WITH g AS (SELECT DISTINCT game_id, white_player, black_player, lower(trim(winner, ' ')) AS w FROM games), "
    "s AS (SELECT white_player AS handle, 1 AS as_white, 0 AS as_black, "
    "CASE w WHEN 'white' THEN 'win' WHEN 'black' THEN 'loss' WHEN 'draw' THEN 'draw' END AS outcome FROM g "
    "UNION ALL SELECT black_player, 0, 1, "
    "CASE w WHEN 'black' THEN 'win' WHEN 'white' THEN 'loss' WHEN 'draw' THEN 'draw' END FROM g) "
    "SELECT handle, CAST(SUM(as_white) AS BIGINT) AS games_as_white, CAST(SUM(as_black) AS BIGINT) AS games_as_black, "
    "COUNT(*) FILTER (WHERE outcome = 'win') AS wins, COUNT(*) FILTER (WHERE outcome = 'loss') AS losses, "
    "COUNT(*) FILTER (WHERE outcome = 'draw') AS draws FROM s WHERE handle IS NOT NULL GROUP BY handle"
)


def player_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per handle (exact text): games as white and as black, and wins, losses and draws.

    Each distinct game counts once (repeated deliveries are copies). The winner is read after
    trimming spaces and lower-casing; a game whose winner is NULL or unrecognised counts as
    played but not as a win, loss or draw. Every game gives one row per side, aggregated per
    handle in one pass, so a handle in a large share of games costs one row per task before the
    shuffle.
    """
    g = games(spark, data_dir).select("game_id", "white_player", "black_player", "winner").distinct()
    w = F.lower(F.trim(F.col("winner")))

    def side(player: str, colour: str, other: str):
        outcome = F.when(w == colour, "win").when(w == other, "loss").when(w == "draw", "draw")
        return F.struct(
            F.col(player).alias("handle"),
            F.lit(1 if colour == "white" else 0).alias("as_white"),
            F.lit(1 if colour == "black" else 0).alias("as_black"),
            outcome.alias("outcome"),
        )

    # Both sides of a game come from one row, so the games are read and de-duplicated once.
    sides = g.select(F.inline(F.array(side("white_player", "white", "black"), side("black_player", "black", "white"))))

    def n(outcome: str):
        return F.count(F.when(F.col("outcome") == outcome, 1))

    return (
        sides.filter(F.col("handle").isNotNull())
        .groupBy("handle")
        .agg(
            F.sum("as_white").cast("bigint").alias("games_as_white"),
            F.sum("as_black").cast("bigint").alias("games_as_black"),
            n("win").alias("wins"),
            n("loss").alias("losses"),
            n("draw").alias("draws"),
        )
    )


RATED_SHARE_BY_OPENING_SQL = (
    "SELECT opening, COUNT(*) AS games, COUNT(*) FILTER (WHERE rated) AS rated_games, "
    "CAST(COUNT(*) FILTER (WHERE rated) AS DOUBLE) / COUNT(*) AS rated_share FROM games GROUP BY opening"
)


def rated_share_by_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per opening (exact text, NULL one key): rows, rated rows and the rated share, to spot
    openings played mostly in unrated games. Repeated rows count each time."""
    g = games(spark, data_dir)
    rated = F.count(F.when(F.col("rated"), 1))
    total = F.count(F.lit(1))
    return g.groupBy("opening").agg(
        total.alias("games"), rated.alias("rated_games"), (rated / total).alias("rated_share")
    )
