"""Secrets in texts: fixed patterns, then random-looking strings by character Markov models.

Two first-order Markov chains over characters, one of random strings and one of ordinary
identifiers, are counted from labelled samples. A long token is reported as `random`
when its log-likelihood ratio between the two favours randomness. Everything is DataFrame
expressions; only the two chains' transition counts reach the driver, a fixed number of rows.

Spans count code points, the end exclusive. Defined results: a null text holds no spans; matches of
one kind never overlap; `random` spans that touch a pattern's span are left out; without samples
of both kinds only the patterns report.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtally.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
IDENTIFIER = r"(?<![A-Za-z0-9+/_-])[A-Za-z][A-Za-z0-9_-]{5,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
STATES = len(ALPHABET) + 1
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Blocks in which long lists and texts are taken.
ITEMS_AT_ONCE, CHARACTERS_AT_ONCE = 128, 1024


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def gather(items: Column, start: Column, step: Callable[[Column, Column], Column], finish: Callable[[Column], Column]) -> Column:
    """F.aggregate for states with a growing list `out`, which starts empty.

    An aggregate copies its state at each step, so a list that grew over all items would take the square of their number.
    Here it grows over a block of items and then joins what earlier blocks gave.
    """

    def add_block(state: Column, block: Column) -> Column:
        return bind(F.aggregate(block, state.withField("out", start["out"]), step), lambda new: new.withField("out", F.concat(state["out"], new["out"])))

    blocks = bind(items, lambda x: F.transform(F.sequence(F.lit(0), F.size(x), F.lit(ITEMS_AT_ONCE)), lambda at: F.slice(x, at + 1, F.lit(ITEMS_AT_ONCE))))
    return F.aggregate(blocks, start, add_block, finish)


def spans_of(text: Column, kind: str, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Where `pattern` matches, leftmost first and without overlaps; `keep` then drops some matches.

    The lengths of the matches and of the pieces between them add up to the positions.
    """

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = part["found"].isNotNull() & (keep(part["found"]) if keep else F.lit(True))
        return F.struct(end.alias("at"), F.when(kept, F.concat(so_far["out"], F.array(span))).otherwise(so_far["out"]).alias("out"))

    parts = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, found: F.struct(before.alias("before"), found.alias("found")),
    )
    found = gather(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out")), step, lambda done: done["out"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """Spans of assigned passwords and tokens, access keys and long hexadecimal runs."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        spans_of(text, "assign", ASSIGN, lambda found: F.length(F.regexp_extract(found, ASSIGN, 2)) >= 12),
        spans_of(text, "access", ACCESS),
        spans_of(text, "hex", HEX),
    ))


def transitions(token: Column) -> Column:
    """The number of each pair of neighbouring characters, 0 to STATES squared - 1."""
    states = F.transform(F.split(token, ""), lambda character: F.instr(F.lit(ALPHABET), character))
    return bind(states, lambda x: F.zip_with(F.slice(x, 1, F.size(x) - 1), F.slice(x, 2, F.size(x) - 1), lambda one, following: one * STATES + following))


def token_samples(documents: DataFrame, limit: int = 20_000) -> DataFrame:
    """Labelled tokens (`token, secret`) of at most `limit` documents, the same ones on each run.

    Values that a pattern finds are secrets; other identifiers, with digits or without, are ordinary.
    """
    chosen = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    found = lambda pattern, group=0: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    secret = F.filter(F.concat(found(ASSIGN, 2), found(ACCESS), found(HEX)), lambda x: F.length(x) >= 12)
    rest = F.regexp_replace("text", ASSIGN, " ")
    ordinary = F.filter(F.array_distinct(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))), lambda x: ~x.rlike(f"{HEX}|{ACCESS}"))
    labelled = lambda tokens, is_secret: F.transform(tokens, lambda x: F.struct(x.alias("token"), F.lit(is_secret).alias("secret")))
    return texts.select(F.inline(F.concat(labelled(secret, True), labelled(ordinary, False))))


def fit_chains(samples: DataFrame, prior: float = 0.5) -> list[float]:
    """Log-likelihood ratio, secret to ordinary, of each transition; all 0 if one kind has no samples."""
    counts = {(row["secret"], row["pair"]): row["count"] for row in samples.select("secret", F.explode(transitions(F.col("token"))).alias("pair"))
              .groupBy("secret", "pair").count().collect()}
    if len({secret for secret, _ in counts}) < 2:
        return [0.0] * STATES**2

    def chance(secret: bool, pair: int) -> float:
        first = pair - pair % STATES
        return (counts.get((secret, pair), 0) + prior) / (leaving[secret, first] + prior * STATES)

    leaving = {(secret, first): sum(counts.get((secret, first + x), 0) for x in range(STATES)) for secret in (True, False) for first in range(0, STATES**2, STATES)}
    return [math.log(chance(True, pair) / chance(False, pair)) for pair in range(STATES**2)]


def apart(spans: Column) -> Column:
    """Sorted spans without the `random` ones that overlap others.

    Each span is held back until the next one has started. As `random` spans never overlap each
    other, whatever overlaps one starts before it or next after it.
    """
    rank = KINDS.index("random")

    def step(so_far: Column, span: Column) -> Column:
        held = F.filter(so_far["held"], lambda x: (x["rank"] < rank) | (x["end"] <= span["start"]))
        hidden = (span["rank"] == rank) & (span["start"] < so_far["reach"])
        return F.struct(
            F.when(span["rank"] == rank, so_far["reach"]).otherwise(F.greatest(so_far["reach"], span["end"])).alias("reach"),
            F.when(hidden, F.array().cast(SPANS)).otherwise(F.array(span)).alias("held"),
            F.concat(so_far["out"], held).alias("out"),
        )

    none = F.struct(F.lit(0).alias("reach"), F.array().cast(SPANS).alias("held"), F.array().cast(SPANS).alias("out"))
    return gather(spans, none, step, lambda done: F.concat(done["out"], done["held"]))


def secret_spans(text: Column, chains: list[float], least: float = 8.0) -> Column:
    """All pattern spans, and tokens whose log-likelihood ratio is at least `least`."""
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in chains)), ",").cast("array<double>")
    ratio = lambda token: F.aggregate(transitions(token), F.lit(0.0), lambda total, pair: total + F.element_at(ratios, pair + 1))
    more = spans_of(F.coalesce(text, F.lit("")), "random", CANDIDATE, lambda found: ratio(found) >= least)
    return apart(F.array_sort(F.concat(pattern_spans(text), more)))


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by `mask`."""

    def masked(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CHARACTERS_AT_ONCE).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(end / CHARACTERS_AT_ONCE).cast("int") - first + 1), "")
            return F.substring(near, start - first * CHARACTERS_AT_ONCE + 1, end - start)

        def step(done: Column, span: Column) -> Column:
            fresh = F.concat(done["out"], F.array(between(done["at"], span["start"]), F.lit(mask)))
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        return gather(spans, none, step, lambda done: F.concat(F.array_join(done["out"], ""), between(done["at"], F.length(text))))

    return F.when(F.size(spans) > 0, bind(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHARACTERS_AT_ONCE}}}"), F.lit(0)), masked)).otherwise(text)


def describe(spans: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each kind its text holds, and where."""
    documents = read_table(spark, data_dir, "documents")
    chains = fit_chains(token_samples(documents))
    spans, base = F.col("spans"), F.filter("spans", lambda x: x["kind"] != "random")
    number = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return documents.select("doc_id", secret_spans(F.col("text"), chains).alias("spans")).select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(describe(base), 256).alias("base_sha256"), describe(spans).alias("spans"), number("random"),
    )
