"""Players across all their games: one strength scale from results alone, and how long they keep playing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.session import new_folder
from tabtally.sources.tables import games

#: Ratings start from MEAN; a player SPREAD points stronger is expected to score ten times as much as the other.
MEAN, SPREAD = 1500, 400
LOG_TEN = math.log(10)


def decided_pairs(games: DataFrame) -> DataFrame:
    """Per pair of players with ``a`` before ``b``: their number of games and what ``a`` scored in them.

    Counts distinct games between two different, known handles that white or black won or that was drawn.
    """
    once = games.select("game_id", "white_player", "black_player", F.lower(F.trim("winner")).alias("winner")).distinct()
    score = F.when(F.col("winner") == "white", 1.0).when(F.col("winner") == "black", 0.0).when(F.col("winner") == "draw", 0.5)
    first = F.col("white_player") < F.col("black_player")
    sides = once.filter("white_player <> black_player").select(
        F.least("white_player", "black_player").alias("a"), F.greatest("white_player", "black_player").alias("b"),
        F.when(first, score).otherwise(1 - score).alias("score"),
    )
    return sides.filter("score IS NOT NULL").groupBy("a", "b").agg(F.count(F.lit(1)).alias("games"), F.sum("score").alias("score"))


def _written(df: DataFrame) -> DataFrame:
    """``df`` through a Parquet table. A checkpoint would keep its estimated size, which grows with each join of a loop."""
    df.write.parquet(folder := new_folder(df.sparkSession, "strengths"))
    return df.sparkSession.read.parquet(folder)


def player_strengths(games: DataFrame, within: float = 0.5) -> DataFrame:
    """``player, games, strength``: the ratings that explain all results at once best.

    They maximise the likelihood of the results, less half the squared distance from 1500 in units of 400
    points, which keeps players who only won or only lost on the scale. Each player's strength is within
    ``within`` points of that maximum's.

    Solved by conjugate gradients, scaled by each player's own curvature. A step joins the pairs with both
    players' directions and sums per player; only a few totals reach the driver. Players are numbered
    first, so that no step moves their handles. The penalty alone curves the objective by 1, so the
    gradient's length bounds the distance to the maximum.
    """
    named = _written(decided_pairs(games))
    names = named.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    names = _written(names.withColumn("player", F.monotonically_increasing_id()))
    number = lambda side: names.select(F.col("name").alias(side), F.col("player").alias(f"number_{side}"))
    numbers = F.col("number_a").alias("a"), F.col("number_b").alias("b")
    gap = F.lit(0.0).alias("gap")  # rating of a less that of b
    pairs = _written(named.join(number("a"), "a").join(number("b"), "b").select(*numbers, "games", "score", gap))
    expected = 1 / (1 + F.exp(-LOG_TEN * F.col("gap")))
    pull = LOG_TEN * (F.col("score") - F.col("games") * expected)
    curve = LOG_TEN**2 * F.col("games") * expected * (1 - expected)

    def by_player(pairs: DataFrame) -> DataFrame:
        both = pairs.select("a", "b", "games", pull.alias("pull"), curve.alias("curve"))
        ends = F.array(*[F.struct(F.col(end).alias("player"), (sign * F.col("pull")).alias("pull"), "curve", "games") for end, sign in (("a", 1), ("b", -1))])
        return both.select(F.inline(ends)).groupBy("player").agg(*[F.sum(name).alias(name) for name in ("pull", "curve", "games")])

    players = by_player(pairs).select(
        "player", "games", F.lit(0.0).alias("rating"), F.lit(0.0).alias("turn"), F.col("pull").alias("slope"), F.lit(0.0).alias("last"),
        (F.col("pull") / (1 + F.col("curve"))).alias("scaled"),
    )
    reached = 0.0
    while True:
        players = _written(players)
        dot = lambda x, y: F.coalesce(F.sum(F.col(x) * F.col(y)), F.lit(0.0))
        sides = ("slope", "slope"), ("scaled", "slope"), ("scaled", "last"), ("turn", "slope"), ("scaled", "scaled"), ("scaled", "turn"), ("turn", "turn")
        steep, gained, old, kept, fresh, mixed, former = players.select(*[dot(*pair) for pair in sides]).first()
        if SPREAD * math.sqrt(steep) <= within:
            break
        again = max(0.0, (gained - old) / reached) if reached else 0.0
        if gained + again * kept <= 0:  # no longer uphill: start anew
            again = 0.0
        reached, turn = gained, (F.col("scaled") + again * F.col("turn")).alias("turn")
        players = players.withColumn("turn", turn)
        end = lambda side: players.select(F.col("player").alias(side), F.col("turn").alias(f"turn_{side}"))
        turned = _written(pairs.join(end("a"), "a").join(end("b"), "b").withColumn("turn", F.col("turn_a") - F.col("turn_b")))
        bend, widest = turned.agg(F.sum(curve * F.col("turn") ** 2), F.max(F.abs("turn"))).first()
        own = fresh + 2 * again * mixed + again**2 * former  # the new turn's squared length
        # A full step could overshoot where the curve flattens out. This length never does.
        step, reach = (gained + again * kept) / (bend + own), LOG_TEN * widest
        step = math.log1p(reach * step) / reach if reach else step
        pairs = turned.select("a", "b", "games", "score", (F.col("gap") + step * F.col("turn")).alias("gap"))
        rating = F.col("rating") + step * F.col("turn")
        slope = F.col("pull") - F.col("rating")
        players = (
            players.select("player", "games", rating.alias("rating"), "turn", F.col("slope").alias("last"))
            .join(by_player(pairs).drop("games"), "player")
            .select("player", "games", "rating", "turn", slope.alias("slope"), "last", (slope / (1 + F.col("curve"))).alias("scaled"))
        )
    middle = players.agg(F.coalesce(F.avg("rating"), F.lit(0.0))).first()[0]  # at the maximum it is 0
    strength = (MEAN + SPREAD * (F.col("rating") - middle)).alias("strength")
    return players.join(names, "player").select(F.col("name").alias("player"), "games", strength)


def fit_player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """All players' strengths on one scale, from game results alone."""
    return player_strengths(games(spark, data_dir))


PLAYER_RETENTION_BY_MONTH_SQL = (
    "WITH a AS (SELECT DISTINCT player, date_trunc('month', played_at)::DATE AS month FROM ("
    "SELECT white_player AS player, played_at FROM games UNION ALL SELECT black_player, played_at FROM games) WHERE player IS NOT NULL), "
    "c AS (SELECT month, min(month) OVER (PARTITION BY player) AS cohort_month FROM a) "
    "SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_after, count(*) AS players FROM c GROUP BY 1, 2"
)


def player_retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of players' first games and number of months since then: how many of them played.

    A player's months are gathered as a set, which the calendar bounds.
    """
    month = F.trunc(F.col("played_at").cast("date"), "month").alias("month")
    active = games(spark, data_dir).select(F.explode(F.array("white_player", "black_player")).alias("player"), month)
    months = active.filter("player IS NOT NULL AND month IS NOT NULL").groupBy("player").agg(F.collect_set("month").alias("months"))
    each = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    after = F.months_between("month", "cohort_month").cast("int").alias("months_after")
    return each.groupBy("cohort_month", after).agg(F.count(F.lit(1)).alias("players"))
