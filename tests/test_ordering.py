"""Range-split ordering helpers against brute force on small made-up rows,
including NULL groups, repeated values and one group holding most rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fieldwork.functions.hashing import order_hash
from fieldwork.operators.ordering import exact_quantiles, hash_positions, next_value, running_totals


def _groups(spark):
    rows = [("hot", float(i % 37)) for i in range(400)]
    rows += [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("b", 5.0), (None, 7.0), (None, 1.0),
             ("c", None), ("c", float("nan")), ("c", 2.0)]
    return spark.createDataFrame(rows, "g string, x double")


def test_exact_quantiles_match_numpy(spark):
    df = _groups(spark)
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75, 0.0, 1.0], by=["g"], buckets=8).toPandas()
    pdf = df.toPandas()
    for (g, p), row in q.set_index(["g", "p"]).iterrows():
        sel = pdf[(pdf.g.isna() if pd.isna(g) else pdf.g == g)].x.dropna().to_numpy()
        assert np.isclose(row.value, np.percentile(sel, p * 100, method="linear")), (g, p)
        assert row.n == len(sel)


def test_exact_quantiles_global(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "x double")
    got = {r.p: r.value for r in exact_quantiles(df, "x", [0.5, 0.25], buckets=3).collect()}
    assert got[0.5] == 2.5 and got[0.25] == 1.75


def test_hash_positions_are_a_permutation(spark):
    df = spark.createDataFrame([(i % 3 if i % 5 else None, i) for i in range(300)], "g int, k long")
    out = hash_positions(df, order_hash("k", seed=3), by=["g"], tie_breakers=["k"], buckets=16).toPandas()
    for g, part in out.groupby(out.g.fillna(-1)):
        assert sorted(part.position) == list(range(len(part)))
    again = hash_positions(df, order_hash("k", seed=3), by=["g"], tie_breakers=["k"], buckets=4).toPandas()
    merged = out.merge(again, on=["g", "k"], suffixes=("", "_2"))
    assert (merged.position == merged.position_2).all()


def test_running_totals_descending(spark):
    df = spark.createDataFrame([(float(s), 1, 0) for s in range(50)], "s double, pos int, neg int")
    out = running_totals(df, "s", {"pos": "cum"}, descending=True, buckets=5).toPandas()
    out = out.sort_values("s", ascending=False)
    assert list(out.cum) == list(range(1, 51))


def test_next_value_follows_order_across_ranges(spark):
    rows = [("hot", i, f"item{i % 7}") for i in range(200)] + [("x", 1, "a"), ("x", 3, "b"), ("y", 2, "c")]
    df = spark.createDataFrame(rows, "key string, t long, v string")
    out = next_value(df, ["key"], ["t"], "v", out="nxt", buckets=6).toPandas()
    pdf = pd.DataFrame(rows, columns=["key", "t", "v"]).sort_values(["key", "t"])
    pdf["want"] = pdf.groupby("key").v.shift(-1)
    merged = out.merge(pdf, on=["key", "t", "v"])
    assert len(merged) == len(rows)
    assert (merged.nxt.fillna("-") == merged.want.fillna("-")).all()
