"""Estimated national volumes against the same iteration in plain Python."""

import datetime as dt
import os
import random
from statistics import median

import pytest
from paystats.plans.credibility import credible_volumes


def plain(claims):
    months, paths = {c[1] for c in claims}, {c[0] for c in claims}
    now = {m: median(v for _, of, v in claims if of == m) for m in months}
    while True:
        errors = {p: [(v / now[m] - 1) ** 2 for of, m, v in claims if of == p] for p in paths}
        weight = {p: 1 / (1e-6 + sum(e) / len(e)) for p, e in errors.items()}
        after = {m: sum(v * weight[p] for p, of, v in claims if of == m) / sum(weight[p] for p, of, _ in claims if of == m) for m in months}
        if all(abs(after[m] / now[m] - 1) <= 1e-6 for m in months):
            return after
        now = after


def test_reports_in_the_wrong_unit_lose_their_say(spark, scratch):
    rng = random.Random(31)
    real = {dt.date(2020 + i // 12, i % 12 + 1, 1): 1000.0 + 50 * i for i in range(24)}
    claims = [(f"sound {p}", m, v * rng.uniform(0.99, 1.01)) for p in range(5) for m, v in real.items() if rng.random() < 0.8]
    claims += [("thousandfold", m, v * 1000) for m, v in real.items()] + [("alone", dt.date(2030, 1, 1), 7.0)]
    got = {r.month: r for r in credible_volumes(spark.createDataFrame(claims, "path string, month date, volume_mn double"), scratch).collect()}
    want = plain(claims)
    assert got.keys() == want.keys()
    for m, row in got.items():
        assert row.volume_mn == pytest.approx(want[m], rel=1e-4)
        assert row.reports == sum(c[1] == m for c in claims)
        assert m not in real or row.reports < 4 or row.volume_mn == pytest.approx(real[m], rel=0.02)
    weights = {r.path: r.weight for r in spark.read.parquet(os.path.join(scratch, "report_weights")).collect()}
    assert weights["thousandfold"] < 1e-3 * min(w for p, w in weights.items() if p != "thousandfold")


def test_no_claims_give_no_months(spark, scratch):
    assert credible_volumes(spark.createDataFrame([], "path string, month date, volume_mn double"), scratch).count() == 0
