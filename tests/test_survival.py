"""Survival estimators on the remission times of Freireich et al. (1963)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.stats import chi2_sf
from tessera.functions.ties import falling_sums
from tessera.operators import survival as sv

GROUP_A = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+".split()
GROUP_B = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23".split()


@pytest.fixture(scope="module")
def records(spark):
    rows = []
    for cohort, times in ((1, GROUP_A), (2, GROUP_B)):
        for t in times:
            rows.append((len(rows) + 1, "leuk", cohort, float(t.rstrip("+")), 0 if t.endswith("+") else 1))
    rows.append(rows[0])  # a repeated record counts once
    rows.append((999, "leuk", 1, None, 1))  # an incomplete record is left out
    df = spark.createDataFrame(rows, "obs_id long, study string, cohort int, time double, delta int")
    return sv.survival_records(df)


def test_event_table_of_group_a(spark, records):
    curve = sv.kaplan_meier(sv.risk_table(records.where("cohort = 1"), ["study"]), ["study"])
    hazard = {r.time: r.hazard for r in sv.cumulative_hazard(curve, ["study"]).collect()}
    na = {r.time: r.hazard for r in sv.cumulative_hazard(sv.risk_table(records.where("cohort = 1"), ["study"]), ["study"], method="nelson_aalen").collect()}
    got = {r.time: r for r in sv.event_table(curve).collect()}
    expected = [
        (6, 21, 3, 0.8571, 0.0764, 0.7198, 1.0000, 0.1542, 0.1429),
        (7, 17, 1, 0.8067, 0.0869, 0.6531, 0.9964, 0.2148, 0.2017),
        (10, 15, 1, 0.7529, 0.0963, 0.5859, 0.9676, 0.2838, 0.2683),
        (13, 12, 1, 0.6902, 0.1068, 0.5096, 0.9348, 0.3708, 0.3517),
        (16, 11, 1, 0.6275, 0.1141, 0.4394, 0.8960, 0.4661, 0.4426),
        (22, 7, 1, 0.5378, 0.1282, 0.3370, 0.8582, 0.6202, 0.5854),
        (23, 6, 1, 0.4482, 0.1346, 0.2488, 0.8074, 0.8026, 0.7521),
    ]
    assert sorted(got) == [float(e[0]) for e in expected]
    for t, n, d, s, se, lo, up, h, nah in expected:
        r = got[float(t)]
        assert (r.n_risk, r.n_event) == (n, d)
        for value, ref in ((r.surv, s), (r.std_err, se), (r.lower, lo), (r.upper, up), (hazard[t], h), (na[t], nah)):
            assert abs(value - ref) < 6e-5


def test_group_b_reaches_zero(spark, records):
    curve = sv.kaplan_meier(sv.risk_table(records.where("cohort = 2"), ["study"]), ["study"])
    last = curve.orderBy(F.col("time").desc()).first()
    assert last.time == 23.0 and last.surv == 0.0
    assert last.std_err is None and last.lower is None and last.upper is None
    hz = sv.cumulative_hazard(curve, ["study"], extend_to=250.0).orderBy("time").collect()
    assert math.isinf(hz[-1].hazard) and hz[-1].extended


def test_medians(spark, records):
    curve = sv.kaplan_meier(sv.risk_table(records, ["study", "cohort"]), ["study", "cohort"])
    med = {r.cohort: r for r in sv.median_survival(curve, ["study", "cohort"]).collect()}
    assert (med[1].n, med[1].events, med[1].median, med[1].lower, med[1].upper) == (21, 9, 23.0, 16.0, None)
    assert med[2].median == 8.0


def test_median_midpoint_rule(spark):
    rows = [(i, "s", 1, float(t), 1) for i, t in enumerate([1, 2, 3, 4])]
    recs = sv.survival_records(spark.createDataFrame(rows, "obs_id long, study string, cohort int, time double, delta int"))
    curve = sv.kaplan_meier(sv.risk_table(recs, ["study"]), ["study"])
    assert sv.median_survival(curve, ["study"]).first().median == 2.5


def test_logrank(spark, records):
    got = {r.cohort: r for r in sv.logrank_test(records).collect()}
    a = got[1]
    assert a.observed == 9.0 and abs(a.expected - 19.2505) < 1e-4
    assert abs(a.chisq - 16.79294) < 1e-4 and a.df == 1
    assert abs(a.p_value - 4.1688e-5) < 1e-8
    assert got[2].chisq == a.chisq


def test_risk_never_rises(spark, data_root):
    import os

    obs = spark.read.parquet(os.path.join(data_root, "odd", "survival_obs.parquet"))
    curve = sv.kaplan_meier(sv.risk_table(sv.survival_records(obs).where("cohort IS NOT NULL"), ["study", "cohort"]), ["study", "cohort"])
    prev = {}
    for r in curve.orderBy("study", "cohort", "time").collect():
        key = (r.study, r.cohort)
        if key in prev:
            assert r.n_risk <= prev[key][0] and r.surv <= prev[key][1] + 1e-15
        prev[key] = (r.n_risk, r.surv)


def test_approximate_quartiles_are_observed_and_close_in_rank(spark, data_root):
    import os

    from tessera.plans import survival as plans

    data_dir = os.path.join(data_root, "odd")
    obs = spark.read.parquet(os.path.join(data_dir, "survival_obs.parquet")).dropDuplicates(["obs_id"])
    times = {}
    for r in obs.where("time IS NOT NULL").select("study", "time").collect():
        times.setdefault(r.study, []).append(r.time)
    for r in plans.survival_time_quartiles_approx(spark, data_dir).collect():
        values = sorted(times[r.study])
        m = len(values)
        assert r.q1 <= r.median <= r.q3
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            assert q in values
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            assert lo - 0.01 * m <= p * m <= hi + 0.01 * m


def test_sums_over_ties_equal_adding_up():
    x, d = np.array([1.0, 3.5, 50.0, 1e5, 2e4 + 0.5, 1e9]), np.array([1, 3, 50, 30_000, 20_000, 5])
    for found, power in zip(falling_sums(x, d), (1, 2)):
        expected = [math.fsum(1 / (a - r) ** power for r in range(n)) for a, n in zip(x, d)]
        assert found == pytest.approx(expected, rel=1e-12)


def plain_likelihood(effects, times):
    """Log partial likelihood with Efron's ties, term by term. ``times`` holds (events, at risk) per group."""
    total = 0.0
    for events, at_risk in times:
        d, weights = sum(events), np.exp(effects)
        total += events @ effects - sum(math.log((at_risk - r / d * events) @ weights) for r in range(d))
    return total


def test_hazard_ratios_are_at_the_top_of_the_likelihood():
    rng = np.random.default_rng(2)
    at_risk = np.sort(rng.integers(40, 200, (30, 3)), axis=0)[::-1]
    events = rng.binomial(at_risk // 8, [0.2, 0.4, 0.7])
    events[0] += 1
    keep = events.sum(axis=1) > 0
    effects, errors = sv.fit_hazard_ratios(events[keep].astype(float), at_risk[keep].astype(float))
    times, best, h = list(zip(events[keep], at_risk[keep])), np.append(0, effects), 1e-3
    top = plain_likelihood(best, times)
    curvature = np.zeros((2, 2))
    for i in range(2):
        for j in range(2):
            step = [np.eye(3)[k + 1] * h for k in (i, j)]
            assert plain_likelihood(best + step[0], times) < top > plain_likelihood(best - step[0], times)
            signs = ((1, 1, 1), (1, -1, -1), (-1, 1, -1), (-1, -1, 1))
            curvature[i, j] = -sum(s * plain_likelihood(best + a * step[0] + b * step[1], times) for a, b, s in signs) / (4 * h * h)
    assert errors == pytest.approx(np.sqrt(np.diag(np.linalg.inv(curvature))), rel=1e-4)


def test_hazard_ratio_of_two_small_cohorts(spark):
    rows = [("a", 1, 1, 1), ("a", 1, 3, 1), ("a", 1, 4, 0), ("a", 2, 1, 1), ("a", 2, 2, 1), ("a", 2, 3, 1)]
    rows += [("quiet", 1, 1, 1), ("quiet", 2, 2, 0), ("alone", 1, 1, 1), ("none", 1, 1, 0), ("none", 2, 1, 0)]
    rows += [("apart", 1, 1, 1), ("apart", 2, 2, 1), ("apart", None, 2, 1)]
    rows = [(i, study, cohort, float(time), delta) for i, (study, cohort, time, delta) in enumerate(rows)]
    table = spark.createDataFrame(rows, "obs_id long, study string, cohort int, time double, delta int")
    found = {(r.study, r.cohort): r for r in sv.hazard_ratios(sv.survival_records(table)).collect()}
    assert set(found) == {(s, c) for s in ("a", "quiet", "none", "apart") for c in (1, 2)}
    second = found["a", 2]
    assert (round(second.hazard_ratio, 6), round(second.std_err, 6), second.n, second.events) == (2.181943, 0.936663, 3, 3)
    assert second.lower == pytest.approx(second.hazard_ratio * math.exp(-1.959964 * second.std_err))
    for study in ("a", "quiet", "none", "apart"):
        assert tuple(found[study, 1])[4:] == (1.0, None, None, None)
        assert study == "a" or tuple(found[study, 2])[4:] == (None,) * 4


def test_chi_square_tail_equals_its_closed_form():
    """With even degrees of freedom the tail is a finite sum."""
    for df in (4, 10, 200):
        for x in (0.5, df * 0.8, df * 1.1, df * 3):
            terms = [math.exp(-x / 2 + k * math.log(x / 2) - math.lgamma(k + 1)) for k in range(df // 2)]
            assert math.isclose(chi2_sf(x, df), math.fsum(terms), rel_tol=1e-9)
