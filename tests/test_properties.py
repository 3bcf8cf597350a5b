"""Generated inputs: the additive merge against a plain-Python upsert."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyhouse.operators import merge_additive

keyed = st.dictionaries(st.integers(0, 6), st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(-50, 50))),
                        max_size=6)


def upsert(target, delta):
    out = dict(target)
    for k, (n, s) in delta.items():
        if k in out:
            on, os_ = out[k]
            out[k] = (on + n, None if os_ is None or s is None else os_ + s)
        else:
            out[k] = (n, s)
    return sorted((k, n, s) for k, (n, s) in out.items())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=keyed, delta=keyed)
def test_merge_matches_upsert(spark, target, delta):
    schema = "k int, n bigint, s bigint"
    t = spark.createDataFrame([(k, n, s) for k, (n, s) in target.items()], schema)
    d = spark.createDataFrame([(k, n, s) for k, (n, s) in delta.items()], schema)
    got = sorted(tuple(r) for r in merge_additive(t, d, ["k"], ["n", "s"]).collect())
    assert got == upsert(target, delta)
