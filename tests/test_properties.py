"""Property tests on generated inputs (made up for the test)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchlake.functions import values
from matchlake.operators.ordering import global_rank

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from("abc"))),
                max_size=60),
       st.booleans(), st.booleans(), st.integers(1, 7))
def test_global_rank_is_sql_rank(spark, rows, ascending, nulls_first, parts):
    indexed = [(k, s, i) for i, (k, s) in enumerate(rows)]
    df = spark.createDataFrame(indexed, "k int, s string, id int")
    got = {r["id"]: r["r"] for r in global_rank(df, [("k", ascending, nulls_first), ("s", True, True)], "r",
                                                 parts).collect()}

    def key(row):
        k, s, _ = row
        k_null = (k is None) != nulls_first
        k_val = 0 if k is None else (k if ascending else -k)
        return (k_null, k_val, s is not None, s or "")

    for row in indexed:
        assert got[row[2]] == 1 + sum(1 for other in indexed if key(other) < key(row))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789-+. ae", max_size=8),
                          st.integers(-2**40, 2**40).map(str)), max_size=30))
def test_loose_integers_accept_only_integer_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(values.to_long("v")).collect()]
    for text, value in zip(texts, got):
        if text is not None and re.fullmatch(r"-?[0-9]+", text) and -2**63 <= int(text) < 2**63:
            assert value == int(text)
        else:
            assert value is None
