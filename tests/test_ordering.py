import random

from matchlake.operators.ordering import global_rank


def test_global_rank_equals_brute_force_with_ties_and_nulls(spark):
    random.seed(7)
    # Made-up rows with repeated keys and nulls, spread over many partitions.
    rows = [(random.choice([None, 1, 2, 3, 4]), random.choice([None, "a", "b"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, id int")
    ranked = {r["id"]: r["r"] for r in global_rank(df, [("k", False, False), ("s", True, True)], "r", 13).collect()}

    def key(row):
        k, s, _ = row
        return (k is None, -(k or 0), s is not None, s or "")

    for row in rows:
        expected = 1 + sum(1 for other in rows if key(other) < key(row))
        assert ranked[row[2]] == expected


def test_global_rank_on_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert global_rank(df, [("k", True, True)], "r").count() == 0


def test_global_rank_of_weighted_values(spark):
    # Made-up values; the null one stands for most rows.
    weights = {None: 1000, 5: 2, 4: 1, 3: 7, 1: 1}
    df = spark.createDataFrame(list(weights.items()), "k int, w long")
    ranked = {r["k"]: r["r"] for r in global_rank(df, [("k", False, False)], "r", 3, weight="w").collect()}
    assert ranked == {5: 1, 4: 3, 3: 4, 1: 11, None: 12}
