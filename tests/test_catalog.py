"""Approximate sizing jobs stay within their stated error of exact answers."""

import math

from pyspark.sql import functions as F

from pitwall.plans import catalog, races


def test_finish_quantiles_are_real_finishes_within_the_rank_tolerance(spark, sf001):
    quantiles = catalog.approx_finish_quantiles(spark, sf001)
    finishes = (races.load_clean(spark, sf001).where("finishing_position is not null")
                .groupBy("series", "driver").agg(F.sort_array(F.collect_list("finishing_position")).alias("f")))
    rows = quantiles.join(finishes, ["series", "driver"]).collect()
    assert rows
    for r in rows:
        n = len(r.f)
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(r.f) if x == value]
            assert ranks, (r.driver, q, value)
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_counts_are_within_five_percent(spark, sf001):
    approx = {(r.kind, r.season): r.approx_count for r in catalog.approx_distinct_entities(spark, sf001).collect()}
    exact = (races.load_clean(spark, sf001).groupBy(F.col("year").alias("season"))
             .agg(F.countDistinct("series", "driver").alias("n")).collect())
    for r in exact:
        assert abs(approx[("driver", r.season)] - r.n) <= 0.05 * r.n
