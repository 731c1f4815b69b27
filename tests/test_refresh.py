"""Refreshing saved results from uploads (files and results made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from tabtally.plans import refresh
from tabtally.session import new_folder
from tabtally.sources.results import ResultStore
from tabtally.sources.tables import REGISTRY_SCHEMA, SAVED_ROWS_SCHEMA, UPLOAD_LINES_SCHEMA
from tests.oracle import assert_same, duck

HEADER = "id,turns,winner,white_rank,black_rank,white_player,opening"
FILES = {
    "Club 7.2024.csv": [HEADER, "1,7,white,1500,1400,p1,x\r", "2,-4,black,1601,1450,p2,x", "", HEADER, "3,+8,white,-3,1700,p1,,"],
    "Club 7.2025.csv": [HEADER, "1,100,draw,1,1,p9,x"],
    "bad.csv": [HEADER, "1,7 ,white,9,1,p1,x"],
    "wide.csv": ["key,n", *(f"k{at % 25:02},{at % 25 // 2}" for at in range(50))],
}
SAVED = [  # name, key column, value column, saved rows
    ("club_7winnercount", "winner", "count", [("white", "1")]),
    ("club_7turnsave", "turns", "ave", [("Ave", "0")]),
    ("CLUB_7winneraveonwhite_rank", "winner", "aveonwhite_rank", [("gone", "0"), ("old", "1")]),
    ("badturnsave", "turns", "ave", [("Ave", "5")]),
    ("badwinnercount", "winner", "count", [("x", "5")]),
    ("widekeytopaveonn", "key", "topaveonn", [("x", "5")]),
    ("widekeysum", "key", "sum", [("x", "6")]),
    ("widenocount", "no", "count", [("x", "7")]),
    ("nofilewinnercount", "winner", "count", [(None, "8")]),
]


@pytest.fixture()
def store(spark):
    folder = new_folder(spark, "store")
    store = ResultStore.open(spark, "refresh_" + folder.rsplit("-", 1)[1], folder)
    entries = [(at, name, key, value) for at, (name, key, value, _) in enumerate(SAVED)]
    rows = [(name.lower(), at + 1, *cells) for name, _, _, own in SAVED for at, cells in enumerate(own)]
    store.adopt(spark.createDataFrame(entries, REGISTRY_SCHEMA), spark.createDataFrame(rows, SAVED_ROWS_SCHEMA))
    return store


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, 3 * at, line) for name, own in FILES.items() for at, line in enumerate(own)]
    return spark.createDataFrame(rows, UPLOAD_LINES_SCHEMA)


def contents(store, token=None):
    found = {}
    for row in store.read_all(F.col("save_token").eqNullSafe(F.lit(token)).alias("fresh")).collect():
        found.setdefault((row["name"], row["fresh"]), []).append((row["key"], row["value"]))
    return found


def test_results_are_recomputed_from_their_files(store, lines):
    token = refresh.refresh_results(store, lines)
    found = {name: sorted(rows, key=str) for name, rows in contents(store, token).items()}
    assert found == {
        ("club_7winnercount", True): [("black", "1"), ("white", "2"), (None, "1")],
        ("club_7turnsave", False): [("Ave", "0")],  # the blank line has no turns cell
        ("club_7winneraveonwhite_rank", False): [("gone", "0"), ("old", "1")],
        ("badturnsave", False): [("Ave", "5")],
        ("badwinnercount", True): [("white", "1")],
        ("widekeytopaveonn", True): [(f"k{at:02}", str(at // 2)) for at in (4, *range(6, 25))],  # k04 and k05 tie for the last place
        ("widekeysum", False): [("x", "6")],
        ("widenocount", False): [("x", "7")],
        ("nofilewinnercount", False): [(None, "8")],
    }
    ranked = [tuple(row) for row in store.read("widekeytopaveonn").collect()]
    assert ranked == sorted(ranked, key=lambda row: (-int(row[1]), row[0]))


def test_means_truncate_toward_zero(store, lines):
    whole = lines.filter("line <> ''")
    token = refresh.refresh_results(store, whole)
    found = contents(store, token)
    assert found["club_7turnsave", True] == [("Ave", "3")]
    assert sorted(found["club_7winneraveonwhite_rank", True]) == [("black", "1601"), ("white", "748")]


def test_a_stopped_refresh_changes_nothing(store, lines, monkeypatch):
    before = contents(store)

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "_write_entries", stopped)  # as if the job ended before its rows counted
    with pytest.raises(RuntimeError):
        refresh.refresh_results(store, lines)
    assert contents(store) == before


def test_refresh_matches_sql(spark, sf001):
    assert_same(refresh.refresh_saved_results(spark, sf001), duck(sf001), refresh.REFRESH_SAVED_RESULTS_SQL)
