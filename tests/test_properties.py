"""Properties of the summaries on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabtally import column_mean, mean_by_key, top_values, value_counts

keys = st.sampled_from(["a", "b", "c", "A", " a", None])
values = st.integers(min_value=-(10**12), max_value=10**12)
rows = st.lists(st.tuples(keys, values), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


@SETTINGS
@given(rows)
def test_counts_add_up_and_means_truncate(spark, data):
    df = spark.createDataFrame(data, "k string, v bigint")
    counts = {r["k"]: r["count"] for r in value_counts(df, "k").collect()}
    assert sum(counts.values()) == len(data)
    means = {r["k"]: r["aveonv"] for r in mean_by_key(df, "k", "v").collect()}
    for k in counts:
        vals = [v for kk, v in data if kk == k]
        assert means[k] == trunc_div(sum(vals), len(vals))
        assert min(vals) <= means[k] <= max(vals)
    assert column_mean(df, "v").collect()[0][0] == trunc_div(sum(v for _, v in data), len(data))


@SETTINGS
@given(rows, st.integers(min_value=1, max_value=5))
def test_top_is_a_prefix_of_the_ranking_and_repartitioning_changes_nothing(spark, data, k):
    df = spark.createDataFrame(data, "k string, v bigint")
    full = [tuple(r) for r in top_values(df, "k", k=1000).collect()]
    assert [tuple(r) for r in top_values(df, "k", k=k).collect()] == full[:k]
    assert [tuple(r) for r in top_values(df.repartition(7), "k", k=k).collect()] == full[:k]
