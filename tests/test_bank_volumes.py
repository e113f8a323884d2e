"""Volume reports against plain versions over small tables."""

import datetime as dt
import random
from statistics import median

import pytest
from paystats.functions.banks import classify_bank
from paystats.plans import bank_volumes, star
from pyspark.sql import functions as F

BANK = "report_month date, bank_name string, volume_mn double, approved_pct double"


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def bank_rows(rng):
    names = ["Canara Bank", "Axis Bank", "Paytm Payments Bank", "Some SFB", "other", "new"]
    rows = [(month(i), n, rng.choice([None, 0.0, rng.randrange(1, 900) / 8]), rng.choice([None, 90.0, 95.5])) for i in range(20) for n in names if rng.random() < 0.8]
    return rows + [(None, "Axis Bank", 5.0, 90.0), (month(50), "rare", 7.5, None)]


def test_every_level_adds_up_from_its_rows(spark):
    rows = bank_rows(random.Random(1))
    names = spark.createDataFrame([(n,) for n in {r[1] for r in rows}], "n string")
    kind = {r.n: r.t for r in names.select("n", classify_bank(F.col("n")).alias("t")).collect()}
    want = {}
    for m, name, volume, rate in rows:
        if m:
            start = m.year if m.month > 3 else m.year - 1
            full = {"fy": f"FY{start}-{(start + 1) % 100:02}", "report_month": m, "bank_type": kind[name]}
            for level, columns in bank_volumes.LEVELS.items():
                group = want.setdefault((level, *[full[c] if c in columns else None for c in full]), ([], []))
                group[0].append(name)
                group[1].append((volume, rate))
    got = {(r.level, r.fy, r.report_month, r.bank_type): r for r in bank_volumes.volume_rollup(spark.createDataFrame(rows, BANK)).collect()}
    assert got.keys() == want.keys()
    for key, (members, figures) in want.items():
        known, rated = [v for v, _ in figures if v is not None], [(v, r) for v, r in figures if v is not None and r is not None]
        assert got[key].banks == len(set(members))
        assert got[key].volume_mn == (pytest.approx(sum(known)) if known else None)
        weight = sum(v for v, _ in rated)
        assert got[key].approval_pct == (pytest.approx(sum(v * r for v, r in rated) / weight) if weight else None)
    assert bank_volumes.volume_rollup(spark.createDataFrame([], BANK)).count() == 0


def test_misprinted_units_are_found(spark):
    rng = random.Random(2)
    rows = [(month(i), f"bank {b}", (b + 1) * (1 + i / 10) * rng.uniform(0.9, 1.1) * (1000 if i == 7 else 1), 0.0) for i in range(12) for b in range(9)]
    rows[15] = (*rows[15][:2], rows[15][2] * 1000, 0.0)
    rows[40] = (*rows[40][:2], rows[40][2] / 1000, 0.0)
    rows += [(month(3), "young", 5.0, 0.0), (month(4), "young", 0.0, 0.0), (month(4), "young", None, 0.0), (None, "young", 3.0, 0.0)]
    got = {(r.report_month, r.bank_name): r for r in bank_volumes.volume_misprints(spark.createDataFrame(rows, BANK)).collect()}
    valid = [r for r in rows if r[0] and r[2]]
    middle = {m: median(r[2] for r in valid if r[0] == m) for m in {r[0] for r in valid}}
    assert len(got) == len(valid)
    for m, name, volume, _ in valid:
        sizes = [r[2] / middle[r[0]] for r in valid if r[1] == name]
        row = got[m, name]
        if len(sizes) < 3:
            assert (row.expected_mn, row.ratio, row.verdict) == (None, None, "unknown")
        else:
            assert row.ratio == pytest.approx(volume / (median(sizes) * middle[m]))
            assert row.verdict == ("too_high" if (m, name) == rows[15][:2] else "too_low" if (m, name) == rows[40][:2] else "ok")


def test_vintages_show_what_was_known_at_each_month_start(spark):
    rng = random.Random(3)
    history = []
    for report in range(4):
        for bank in range(5):
            times = sorted(dt.datetime(2021, 1, 1) + dt.timedelta(hours=rng.choice([0, 24 * 31, rng.randrange(9000)])) for _ in range(rng.randrange(1, 5)))
            history += [(month(report), f"b{bank}", rng.choice([None, rng.randrange(99) / 4]), at, end) for at, end in zip(times, [*times[1:], None])]
    history.append((None, "b0", 1.0, dt.datetime(2030, 1, 1), None))
    schema = "report_month date, bank_name string, volume_mn double, valid_from timestamp, valid_to timestamp"
    got = {(r.as_of, r.report_month): (r.banks, r.volume_mn) for r in bank_volumes.bank_volume_vintages(spark.createDataFrame(history, schema)).collect()}
    dated = [h for h in history if h[0]]
    starts = [dt.datetime(2021 + i // 12, i % 12 + 1, 1) for i in range(40)]
    first, last = (next(s for s in starts if s >= end(h[3] for h in dated)) for end in (min, max))
    want = {}
    for at in (s for s in starts if first <= s <= last):
        for m in {h[0] for h in dated}:
            known = [h[2] for h in dated if h[0] == m and h[3] <= at and (h[4] is None or h[4] > at)]
            if known:
                volumes = [v for v in known if v is not None]
                want[at.date(), m] = (len(known), sum(volumes) if volumes else None)
    assert got == want


def test_active_banks_come_from_stored_summaries(spark, scratch):
    rng = random.Random(4)
    rows = [(f"f{rng.randrange(3)}", month(i), f"bank {rng.randrange(30 * (i + 1))}") for i in [*range(14), 30] for _ in range(200)]
    sketches = star.store_bank_sketches(spark.createDataFrame(rows, "path string, month date, bank_name string"), scratch)
    got = {r.month: r.banks_approx for r in star.approx_active_banks(sketches).collect()}
    assert got.keys() == {r[1] for r in rows}
    for i in [*range(14), 30]:
        exact = len({name for _, m, name in rows if any(m == month(j) for j in range(max(0, i - 11), i + 1))})
        assert got[month(i)] == pytest.approx(exact, rel=0.05)
