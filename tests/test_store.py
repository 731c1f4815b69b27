"""Saving, listing, reading and dropping results in a store (invented games, made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from tabtally import column_mean, top_by_mean, value_counts
from tabtally.functions.names import check_name
from tabtally.session import new_folder
from tabtally.sources.results import ResultStore, derived_name, result_rows

GAMES = [
    ("1", "30", "white", "1500"), ("2", "31", "white", "1601"), ("3", "30", "black", "1200"),
    ("4", "9", "draw", "1000"), ("5", "31", "white", "1550"), ("6", "30", "black", "1301"),
]


@pytest.fixture()
def matches(spark):
    return spark.createDataFrame(GAMES, "id string, turns string, winner string, white_rank string")


@pytest.fixture()
def store(spark, request):
    folder = new_folder(spark, "store")
    return ResultStore.open(spark, "store_" + folder.rsplit("-", 1)[1], folder)


def listing(store):
    return sorted(tuple(r) for r in store.list().collect())


def test_lifecycle(spark, store, matches):
    assert listing(store) == []
    name = derived_name("matches", "winner", "count")
    store.save(*result_rows(value_counts(matches, "winner"), name, "winner", "count"))
    assert listing(store) == [("matcheswinnercount", "winner", "count")]
    first = sorted(tuple(r) for r in store.read(name).collect())
    assert first == [("black", "2"), ("draw", "1"), ("white", "3")]

    other = spark.createDataFrame([("nobody", 99)], "winner string, count bigint")
    store.save(*result_rows(other, name, "winner", "count"))
    assert sorted(tuple(r) for r in store.read(name).collect()) == first

    store.save(*result_rows(column_mean(matches, "turns"), "matchesturnsave", "turns", "ave"))
    assert [tuple(r) for r in store.read("matchesturnsave").collect()] == [("Ave", "26")]

    ranked = top_by_mean(matches, "winner", "turns")
    store.save(*result_rows(ranked, "matcheswinnertopaveonturns", "winner", "topaveonturns"))
    assert [tuple(r) for r in store.read("matcheswinnertopaveonturns").collect()] == [
        ("black", "30"), ("white", "30"), ("draw", "9")
    ]

    store.drop(name)
    store.drop(name)
    with pytest.raises(KeyError):
        store.read(name)
    assert name not in [r[0] for r in listing(store)]

    store.save(*result_rows(other, name, "winner", "count"))
    assert [tuple(r) for r in store.read(name).collect()] == [("nobody", "99")]


def test_save_all_keeps_each_order(spark, store, matches):
    pairs = [
        result_rows(top_by_mean(matches, "winner", "turns"), "a_top", "winner", "topaveonturns"),
        result_rows(value_counts(matches, "turns"), "a_count", "turns", "count"),
    ]
    store.save_all(pairs)
    assert [r[0] for r in store.read("a_top").collect()] == ["black", "white", "draw"]
    assert store.rows().filter(F.col("table_name") == "a_count").count() == 3


@pytest.mark.parametrize("bad", ["other.t", "t; DROP TABLE u", "Upper", "", "a b"])
def test_invalid_names_are_refused(spark, store, matches, bad):
    with pytest.raises(ValueError):
        check_name(bad)
    with pytest.raises(ValueError):
        result_rows(value_counts(matches, "winner"), bad, "winner", "count")
    with pytest.raises(ValueError):
        store.drop(bad)
    assert listing(store) == []


def test_derived_names_are_clean():
    assert derived_name("Club 7", "Winner", "count") == "club_7winnercount"
    assert derived_name("games", "white_player", "topaveon", "white_rank") == "gameswhite_playertopaveonwhite_rank"


def test_drop_where_leaves_other_results(spark, store, matches):
    store.save_all([
        result_rows(value_counts(matches, "winner"), "lobby_exportwinnercount", "winner", "count"),
        result_rows(value_counts(matches, "turns"), "club1turnscount", "turns", "count"),
    ])
    before = sorted(tuple(r) for r in store.read("club1turnscount").collect())
    store.drop_where(lambda n: n.startswith("lobby_export"))
    assert listing(store) == [("club1turnscount", "turns", "count")]
    assert sorted(tuple(r) for r in store.read("club1turnscount").collect()) == before


def test_rows_of_an_unfinished_save_are_never_read(spark, store, matches):
    rows, entry = result_rows(value_counts(matches, "winner"), "half_saved", "winner", "count")
    rows.select("*", F.lit("lost-save").alias("save_token"), F.lit(0).alias("bucket")).write.insertInto(store.rows_table)
    assert listing(store) == []
    store.save(rows, entry)
    assert listing(store) == [("half_saved", "winner", "count")]
    got = sorted(tuple(r) for r in store.read("half_saved").collect())
    assert got == [("black", "2"), ("draw", "1"), ("white", "3")]


def test_concurrent_saves_of_one_name_never_mix(spark, store, matches):
    from concurrent.futures import ThreadPoolExecutor

    first = value_counts(matches, "winner")
    second = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3), ("w", 4)], "winner string, count bigint")

    def save(df):
        store.save(*result_rows(df, "clash", "winner", "count"))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(save, [first, second]))
    got = sorted(tuple(r) for r in store.read("clash").collect())
    assert got in (
        sorted((r[0], str(r[1])) for r in first.collect()),
        sorted((r[0], str(r[1])) for r in second.collect()),
    )
    assert listing(store) == [("clash", "winner", "count")]


def test_named_functions_and_id_key(spark, store, matches):
    from tabtally.sources.results import drop_result, list_results, read_result, save_result

    save_result(store, value_counts(matches, "id"), "matchesidcount", "id", "count")
    assert [tuple(r) for r in list_results(store).collect()] == [("matchesidcount", "id_key", "count")]
    assert read_result(store, "matchesidcount").columns == ["id_key", "count"]
    drop_result(store, "matchesidcount")
    assert list_results(store).count() == 0


def test_reopened_store_keeps_saves_and_drops(spark, matches):
    folder = new_folder(spark, "store")
    first = ResultStore.open(spark, "keep_" + folder.rsplit("-", 1)[1], folder)
    first.save(*result_rows(value_counts(matches, "winner"), "kept", "winner", "count"))
    first.save(*result_rows(value_counts(matches, "turns"), "gone", "turns", "count"))
    first.drop("gone")
    # A second namespace over the same folder stands in for a new session's empty catalog.
    again = ResultStore.open(spark, "again_" + folder.rsplit("-", 1)[1], folder)
    assert listing(again) == [("kept", "winner", "count")]
    assert sorted(tuple(r) for r in again.read("kept").collect()) == [("black", "2"), ("draw", "1"), ("white", "3")]
    again.save(*result_rows(value_counts(matches, "id"), "kept", "id", "count"))
    assert sorted(tuple(r) for r in again.read("kept").collect()) == [("black", "2"), ("draw", "1"), ("white", "3")]


def stopped(*args):
    raise RuntimeError("stopped")


def text_rows(spark, name, *cells):
    schema = "table_name string, row_id bigint, key_text string, value_text string"
    return spark.createDataFrame([(name, at + 1, *cell) for at, cell in enumerate(cells)], schema)


def test_replacing_and_dropping_stop_without_half_results(spark, store, matches, monkeypatch):
    store.save_all([result_rows(value_counts(matches, key), f"by_{key}", key, "count") for key in ("winner", "turns")])
    old = {name: store.read(name).collect() for name in ("by_winner", "by_turns")}
    fresh = text_rows(spark, "by_winner", ("white", "7"), (None, "1")).unionByName(text_rows(spark, "unsaved", ("x", "1")))

    for change in (lambda: store.replace(fresh), lambda: store.drop("by_turns")):
        with monkeypatch.context() as patched:
            patched.setattr(store, "_write_entries", stopped)  # as if the job ended before its rows counted
            with pytest.raises(RuntimeError):
                change()
        assert {name: store.read(name).collect() for name in old} == old

    store.replace(fresh)
    assert [tuple(r) for r in store.read("by_winner").collect()] == [("white", "7"), (None, "1")]
    assert store.read("by_turns").collect() == old["by_turns"]
    store.replace(text_rows(spark, "by_winner", ("black", "2")))
    files = {f for f in store.rows().inputFiles()}
    store.drop("by_turns")
    assert files == {f for f in store.rows().inputFiles()}
    assert listing(store) == [("by_winner", "winner", "count")]
    assert [tuple(r) for r in store.read("by_winner").collect()] == [("black", "2")]

    folder = new_folder(spark, "store")
    copy = ResultStore.open(spark, "copy_" + folder.rsplit("-", 1)[1], folder)
    store.copy_to(copy)
    assert listing(copy) == listing(store) and copy.rows().count() == 1


def test_reading_one_result_reads_one_partition(store, matches, capsys):
    store.save(*result_rows(value_counts(matches, "winner"), "by_winner", "winner", "count"))
    store.read("by_winner").explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert any("bucket" in line and "save_token" in line for line in filters)


def test_views_follow_replacements_and_drops(spark, store, matches):
    store.save(*result_rows(column_mean(matches, "turns"), "turns_mean", "turns", "ave"))
    store.publish(["turns_mean"])
    view = f"{store.namespace}.turns_mean"
    assert spark.table(view).columns == ["id", "key", "value"]
    assert [tuple(r)[1:] for r in spark.table(view).collect()] == [("Ave", "26")]
    store.replace(text_rows(spark, "turns_mean", ("Ave", "30")))
    assert [tuple(r)[1:] for r in spark.table(view).collect()] == [("Ave", "30")]
    store.drop("turns_mean")
    assert not spark.catalog.tableExists(view)
    with pytest.raises(ValueError):
        store.publish(["saved_rows"])
