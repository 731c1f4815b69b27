"""Random sequences of saves and drops against a plain-Python model of the store."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabtally.session import new_folder
from tabtally.sources.results import ResultStore

NAMES = ["r1", "r2", "r3"]
save = st.tuples(
    st.just("save"),
    st.dictionaries(st.sampled_from(NAMES), st.lists(st.integers(0, 9), min_size=1, max_size=3), min_size=1),
)
drop = st.tuples(st.just("drop"), st.sampled_from(NAMES))
programs = st.lists(st.one_of(save, drop), min_size=1, max_size=5)


@settings(max_examples=int(os.environ.get("STORE_EXAMPLES", "5")), deadline=None, suppress_health_check=list(HealthCheck))
@given(programs)
def test_store_matches_model(spark, program):
    folder = new_folder(spark, "store")
    store = ResultStore.open(spark, "model_" + folder.rsplit("-", 1)[1], folder)
    model = {}
    for op, arg in program:
        if op == "save":
            rows = [(name, i + 1, f"k{v}", str(v)) for name, values in arg.items() for i, v in enumerate(values)]
            entries = [(name, "k", "v") for name in arg]
            store.save(
                spark.createDataFrame(rows, "table_name string, row_id bigint, key_text string, value_text string"),
                spark.createDataFrame(entries, "table_name string, col1_name string, col2_name string"),
            )
            for name, values in arg.items():
                model.setdefault(name, [(f"k{v}", str(v)) for v in values])
        else:
            store.drop(arg)
            model.pop(arg, None)
    assert sorted(r["name"] for r in store.list().collect()) == sorted(model)
    for name, rows in model.items():
        assert [tuple(r) for r in store.read(name).collect()] == rows
