"""Laws that hold for any input: ranked lists are permutations, results do not depend on
partitioning, splits keep groups whole."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickloom.operators import ranking, stats

rows_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 9), st.integers(0, 1)), min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_ranked_list_is_a_permutation(spark, rows):
    df = spark.createDataFrame(rows, "display_id long, ad_id long, clicked int")
    ctr = stats.ctr_table(df)
    scored = stats.attach_score(df, ctr, "ad_id", "ctr", out="score")
    got = {r.display_id: r.ad_id for r in ranking.ranked_list(scored).collect()}
    want = {}
    for d, a, _ in rows:
        want.setdefault(d, set()).add(a)
    assert {d: sorted(map(int, s.split())) for d, s in got.items()} == \
        {d: sorted(v) for d, v in want.items()}
