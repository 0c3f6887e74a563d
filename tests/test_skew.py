from collections import Counter

from tessera.operators.skew import hot_keys, salted_join


def test_salted_join_equals_plain_join(spark):
    # Made-up skewed data: key 1 holds most rows; key 3 has two dimension rows, key 9 none.
    big = spark.createDataFrame([(i, 1 if i % 10 else (i % 7), f"v{i}") for i in range(2000)] + [(5000, None, "n")],
                                "rid bigint, k int, v string")
    small = spark.createDataFrame([(1, "one"), (3, "three"), (3, "tres"), (0, "zero"), (5, "five")],
                                  "k int, name string")
    assert hot_keys(big, "k", 0.05) == [1]
    for how in ("inner", "left"):
        plain = Counter(tuple(r) for r in big.join(small, "k", how).collect())
        salted = Counter(tuple(r) for r in salted_join(big, small, "k", ["rid"], how, share=0.05, salts=8).collect())
        assert salted == plain
