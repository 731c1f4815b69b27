"""How games go on from each sequence of first moves that several of them share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.operators.running import in_ranges, with_neighbours
from tabtally.sources.tables import games

OUTCOMES = {"white_wins": "white", "black_wins": "black", "draws": "draw"}
OPENING_EXPLORER_SQL = (
    "WITH g AS (SELECT DISTINCT game_id, lower(trim(winner, ' ')) AS w, "
    "list_filter(string_split(moves, ' '), lambda x: x <> '') AS m FROM games), "
    "s AS (SELECT array_to_string(m[1:n], ' ') AS sequence, CAST(n AS INTEGER) AS plies, w FROM g, range(1, 400) r(n) WHERE n <= len(m)) "
    "SELECT sequence, plies, count(*) AS games, count(*) FILTER (WHERE w = 'white') AS white_wins, "
    "count(*) FILTER (WHERE w = 'black') AS black_wins, count(*) FILTER (WHERE w = 'draw') AS draws "
    "FROM s GROUP BY sequence, plies HAVING count(*) > 1"
)


def shared_moves(moves: Column, other: Column) -> Column:
    """How many first moves two different games share; 0 without another game."""
    same = F.zip_with(moves, other, lambda x, y: x.eqNullSafe(y))
    return F.when(other.isNull(), 0).otherwise(F.array_position(same, False) - 1)


def shared_openings(games: DataFrame) -> DataFrame:
    """Every sequence of first moves with which at least two games begin, and how those games ended.

    Reads ``game_id``, ``moves`` and ``winner``; rows that share a ``game_id`` are one game. In sorted
    order, the game that shares most moves with another stands right beside it. So each game emits only
    the sequences that it shares with a neighbour, however long, and a game that shares none emits none.
    Games with the same moves are added up first.
    """
    winner = F.lower(F.trim("winner"))
    once = games.select("game_id", "moves", winner.alias("winner")).distinct()
    # Each move ends in a space, so games that share a sequence are neighbours whatever its letters are.
    moves = F.concat(F.array_join(F.array_remove(F.split("moves", " "), ""), " "), F.lit(" ")).alias("line")
    counts = {"games": F.count(F.lit(1)), **{name: F.count_if(F.col("winner") == outcome) for name, outcome in OUTCOMES.items()}}
    lines = once.select(moves, "winner").filter("line > ' '").groupBy("line").agg(*[count.alias(name) for name, count in counts.items()])
    near = with_neighbours(in_ranges(lines, "line"), "line", "before", "after")
    split = near.select(*counts, *[F.split(F.rtrim(name), " ").alias(name) for name in ("line", "before", "after")])
    shared = F.greatest(shared_moves(F.col("line"), F.col("before")), shared_moves(F.col("line"), F.col("after")))
    plies = F.when(F.col("games") > 1, F.size("line")).otherwise(shared).cast("int")
    each = split.select("line", *counts, plies.alias("shared")).filter("shared > 0")
    each = each.select("line", *counts, F.explode(F.sequence(F.lit(1), "shared")).alias("plies"))
    sequences = each.select(F.array_join(F.slice("line", 1, F.col("plies")), " ").alias("sequence"), "plies", *counts)
    return sequences.groupBy("sequence", "plies").agg(*[F.sum(name).alias(name) for name in counts])


def opening_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sequence of first moves that several games share: its length, games, wins and draws."""
    return shared_openings(games(spark, data_dir))
