"""Property tests on generated inputs: exact quantile cutoff and dense
numbering against brute force, and the stored-list JSON round trip."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewise.functions.lists import items_from_list, list_to_json, parse_list
from ratewise.operators import indexing, split

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(ts=st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=60),
       q=st.sampled_from([0.5, 0.8, 0.95]), exact_rows=st.integers(min_value=1, max_value=80),
       accuracy=st.sampled_from([4, 10, 1000]))
def test_exact_cutoff_is_the_smallest_time_reaching_the_share(spark, ts, q, exact_rows, accuracy):
    df = spark.createDataFrame([(int(t),) for t in ts], "ts long")
    got = split.exact_cutoff(df, q, exact_rows=exact_rows, accuracy=accuracy)
    ordered = sorted(ts)
    need = math.ceil(q * len(ts) - 1e-9)
    assert got == ordered[max(need, 1) - 1]


@SETTINGS
@given(ids=st.lists(st.sampled_from(["a", "B", "b ", " b", "c", "é", "é", "zz"]), min_size=1, max_size=40),
       ranges=st.integers(min_value=1, max_value=4))
def test_dictionary_is_a_dense_numbering_by_count_then_bytes(spark, ids, ranges):
    df = spark.createDataFrame([(i,) for i in ids], "user_id string")
    got = {r.id: (r.idx, r.n) for r in indexing.fit_id_dictionary(df, "user_id", ranges).collect()}
    counts = {i: ids.count(i) for i in set(ids)}
    order = sorted(counts, key=lambda i: (-counts[i], i.encode("utf-8")))
    assert got == {i: (pos, counts[i]) for pos, i in enumerate(order)}


@SETTINGS
@given(entries=st.lists(st.tuples(st.text(min_size=1, max_size=6),
                                  st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), max_size=8))
def test_stored_list_round_trip(spark, entries):
    df = spark.createDataFrame([(entries,)], "l array<struct<item_id:string,score:double>>")
    text = df.select(list_to_json(F.col("l")).alias("v"))
    back = text.select(items_from_list(parse_list("v")).alias("items")).first()["items"]
    assert [e.item_id for e in back] == [i for i, _ in entries]
    assert all(abs(e.score - round(s, 4)) <= 1e-4 for e, (_, s) in zip(back, entries))
