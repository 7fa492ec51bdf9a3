"""Laws of the split, the quantiles, the approximations and the models."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxlens import jobs
from taxlens.functions.stats import exact_quantiles
from taxlens.plans.tables import Tables


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from([0.0, 0.5, 1.0, 2.5]) | st.floats(-5, 5)),
                min_size=1, max_size=60))
def test_ranked_quantiles_equal_percentile(spark, values):
    df = spark.createDataFrame(values, "g int, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    ranked = {r["g"]: [r[n] for n in names]
              for r in exact_quantiles(df, ["g"], "v", probs, names, grid=4, hash_limit=0).collect()}
    plain = {r["g"]: r["p"] for r in df.groupBy("g").agg(F.percentile("v", probs).alias("p")).collect()}
    assert ranked.keys() == plain.keys()
    for g in plain:
        assert ranked[g] == pytest.approx(plain[g], abs=1e-12)


def test_benchmark_quartiles_are_ordered_and_repartition_invariant(spark, sf001):
    tb = Tables(spark, sf001)
    sb = tb.sector_benchmark
    assert sb.where(~((F.col("rate_p25") <= F.col("rate_median")) & (F.col("rate_median") <= F.col("rate_p75")))
                    ).count() == 0
    counts = tb.company_month.where(F.col("sector").isNotNull()).groupBy("period", "sector").count()
    assert sb.join(counts, ["period", "sector"]).where(F.col("n_companies") != F.col("count")).count() == 0
    shuffled = Tables(spark, sf001)
    shuffled.__dict__["lines"] = tb.lines.repartition(13)
    a = sorted(tuple(r) for r in sb.collect())
    b = sorted(tuple(r) for r in shuffled.sector_benchmark.collect())
    assert a == b


def test_approx_quartiles_within_rank_band(spark, sf001):
    tb = Tables(spark, sf001)
    approx = jobs.approx_sector_quartiles(spark, sf001)
    rates = tb.company_month.where(F.col("sector").isNotNull() & F.col("rate").isNotNull())
    ranked = {}
    for r in rates.select("period", "sector", "rate").collect():
        ranked.setdefault((r[0], r[1]), []).append(r[2])
    rows = approx.collect()
    assert len(rows) == tb.sector_benchmark.count()
    for r in rows:
        vals = sorted(ranked[(r["period"], r["sector"])])
        n = len(vals)
        assert r["n_rates"] == n
        for q, name in [(0.25, "rate_p25"), (0.5, "rate_p50"), (0.75, "rate_p75")]:
            band = 0.01 * n + 1
            lo, hi = max(1, int(q * n - band)), min(n, int(q * n + band) + 1)
            assert vals[lo - 1] <= r[name] <= vals[hi - 1]


def test_approx_company_counts_within_five_percent(spark, sf001):
    tb = Tables(spark, sf001)
    approx = jobs.approx_company_counts(spark, sf001)
    exact = (tb.lines.join(tb.taxpayers.select("company_id", "sector"), "company_id", "left")
               .groupBy("period", "sector").agg(F.count_distinct("company_id").alias("n")))
    on = (approx["period"] == exact["period"]) & approx["sector"].eqNullSafe(exact["sector"])
    joined = approx.join(exact, on, "full").collect()
    for r in joined:
        assert r["n"] is not None and r["n_companies_approx"] is not None
        if r["n"] <= 100:
            assert r["n_companies_approx"] == r["n"]
        assert abs(r["n_companies_approx"] - r["n"]) <= 0.05 * r["n"]


def test_benchmarks_equal_on_ranked_path(spark, sf0001):
    from taxlens.config import Thresholds
    plain = Tables(spark, sf0001)
    ranked = Tables(spark, sf0001, Thresholds(quantile_hash_limit=0))
    assert ranked.large_groups_possible and not plain.large_groups_possible
    for name in ("sector_benchmark", "size_benchmark"):
        a = sorted(tuple(round(x, 12) if isinstance(x, float) else x for x in r)
                   for r in getattr(plain, name).collect())
        b = sorted(tuple(round(x, 12) if isinstance(x, float) else x for x in r)
                   for r in getattr(ranked, name).collect())
        assert a == b


def test_size_groups_never_exceed_their_sector_month(spark, sf001):
    tb = Tables(spark, sf001)
    per_sector = (tb.company_month.where(F.col("sector").isNotNull())
                    .groupBy("period", "sector").agg(F.count(F.lit(1)).alias("n")))
    sizes = tb.size_benchmark.groupBy("period", "sector").agg(F.sum("n_companies").alias("s"))
    assert sizes.join(per_sector, ["period", "sector"], "left").where(
        F.col("n").isNull() | (F.col("s") > F.col("n"))).count() == 0
