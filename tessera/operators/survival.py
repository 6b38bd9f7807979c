"""Right-censored survival analysis: risk tables, Kaplan-Meier curves with
log-scale Greenwood bounds, medians, log-rank tests and cumulative hazards.

Every curve is computed per group after aggregating the records to one row
per distinct follow-up time, so the window functions below run over at most
(number of distinct times) rows per group, however many subjects there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.stats import chi2_sf
from tessera.functions.ties import falling_sums

Z_95 = 1.959964
MEDIAN_TOLERANCE = 1.5e-8
NEWTON_STEPS = 500


def survival_records(
    obs: DataFrame, time: str = "time", event: str = "delta", id_col: str = "obs_id", keep=("study", "cohort")
) -> DataFrame:
    """Valid records: non-null ``time >= 0`` and event flag 0 or 1; a repeated
    id counts once."""
    valid = obs.where(F.col(time).isNotNull() & (F.col(time) >= 0) & F.col(event).isin(0, 1))
    return valid.dropDuplicates([id_col]).select(
        id_col, *keep, F.col(time).cast("double").alias("time"), F.col(event).cast("int").alias("event")
    )


def risk_table(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and distinct time: ``n_risk`` (records with time >= t, those
    censored at t included), ``n_event`` and ``n_censor``."""
    per_time = records.groupBy(*by, "time").agg(
        F.sum("event").cast("long").alias("n_event"),
        (F.count(F.lit(1)) - F.sum("event")).cast("long").alias("n_censor"),
        F.count(F.lit(1)).alias("n_here"),
    )
    later_first = Window.partitionBy(*by).orderBy(F.col("time").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_time.select(
        *by, "time", F.sum("n_here").over(later_first).cast("long").alias("n_risk"), "n_event", "n_censor"
    )


def kaplan_meier(table: DataFrame, by: Sequence[str], z: float = Z_95) -> DataFrame:
    """Adds ``surv``, ``std_err``, ``lower`` and ``upper`` to a risk table.

    ``surv`` is the running product of ``1 - d/n``, so it reaches exactly 0
    when everyone at risk has the event. Bounds are ``surv * exp(-/+ z *
    sigma)`` with Greenwood's ``sigma^2 = sum d / (n (n - d))``, the upper one
    capped at 1; all three are null where ``surv`` is 0.
    """
    so_far = Window.partitionBy(*by).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d, n = F.col("n_event"), F.col("n_risk")
    surv = F.product(F.lit(1.0) - d / n).over(so_far)
    greenwood = F.sum(F.try_divide(d, n * (n - d))).over(so_far)
    curve = table.withColumn("surv", surv).withColumn("__sigma", F.sqrt(greenwood))
    alive = F.col("surv") > 0
    return curve.select(
        *table.columns,
        "surv",
        F.when(alive, F.col("surv") * F.col("__sigma")).alias("std_err"),
        F.when(alive, F.col("surv") * F.exp(-z * F.col("__sigma"))).alias("lower"),
        F.when(alive, F.least(F.lit(1.0), F.col("surv") * F.exp(z * F.col("__sigma")))).alias("upper"),
    )


def event_table(curve: DataFrame) -> DataFrame:
    """The curve at event times only."""
    return curve.where(F.col("n_event") > 0)


def curve_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Step-curve points plus one origin ``(0, 1, 1, 1, 0)`` per group."""
    points = curve.select(
        *by, F.lit(False).alias("origin"), "time", "surv", "upper", "lower", "n_censor"
    )
    origins = curve.select(*by).distinct().select(
        *by,
        F.lit(True).alias("origin"),
        F.lit(0.0).alias("time"),
        F.lit(1.0).alias("surv"),
        F.lit(1.0).alias("upper"),
        F.lit(1.0).alias("lower"),
        F.lit(0).cast("long").alias("n_censor"),
    )
    return points.unionByName(origins)


def censor_points(curve: DataFrame, by: Sequence[str]) -> DataFrame:
    """Curve points where someone was censored (no rows if nobody was)."""
    return curve.where(F.col("n_censor") > 0).select(*by, "time", "surv", "n_censor")


def median_survival(curve: DataFrame, by: Sequence[str], tol: float = MEDIAN_TOLERANCE) -> DataFrame:
    """Median time of ``surv``, ``lower`` and ``upper`` per group.

    The median of a curve is the first time its value is at most 0.5 (within
    ``tol``); if the value there equals 0.5 and falls later, it is the
    midpoint of that time and the time of the next fall. Null if the curve
    never gets there.
    """
    long = curve.select(
        *by,
        "time",
        F.explode(F.array(*[F.struct(F.lit(c).alias("curve"), F.col(c).alias("value")) for c in ("surv", "lower", "upper")])).alias("p"),
    ).select(*by, "time", "p.curve", "p.value")
    low = long.where(F.col("value").isNotNull() & (F.col("value") < 0.5 + tol))
    first = low.groupBy(*by, "curve").agg(F.min_by(F.struct("time", "value"), "time").alias("f"))
    later = (
        low.join(first, [*by, "curve"])
        .where((F.col("time") > F.col("f.time")) & (F.col("value") < F.col("f.value")))
        .groupBy(*by, "curve")
        .agg(F.min("time").alias("t2"))
    )
    at_half = F.abs(F.col("f.value") - 0.5) < tol
    med = first.join(later, [*by, "curve"], "left").select(
        *by,
        "curve",
        F.when(at_half & F.col("t2").isNotNull(), (F.col("f.time") + F.col("t2")) / 2).otherwise(F.col("f.time")).alias("m"),
    )
    wide = med.groupBy(*by).agg(
        *[F.max(F.when(F.col("curve") == c, F.col("m"))).alias(name) for c, name in (("surv", "median"), ("lower", "lower"), ("upper", "upper"))]
    )
    sizes = curve.groupBy(*by).agg(F.max("n_risk").alias("n"), F.sum("n_event").cast("long").alias("events"))
    return sizes.join(wide, list(by), "left").select(*by, "n", "events", "median", "lower", "upper")


def cumulative_hazard(curve: DataFrame, by: Sequence[str], method: str = "neg_log_km", extend_to: float | None = None) -> DataFrame:
    """Cumulative hazard at event times.

    ``neg_log_km`` is ``-ln S(t)`` (``+Infinity`` where S is 0);
    ``nelson_aalen`` is the running sum of ``d/n``. With ``extend_to``, a
    group whose last event time is earlier gets one more row there with the
    last value (``extended = true``).
    """
    so_far = Window.partitionBy(*by).orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if method == "nelson_aalen":
        hazard: Column = F.sum(F.col("n_event") / F.col("n_risk")).over(so_far)
    elif method == "neg_log_km":
        hazard = F.when(F.col("surv") > 0, -F.log(F.col("surv"))).otherwise(F.lit(float("inf")))
    else:
        raise ValueError(f"unknown hazard method {method!r}")
    events = event_table(curve.withColumn("hazard", hazard)).select(*by, "time", "hazard", F.lit(False).alias("extended"))
    if extend_to is None:
        return events
    last = events.groupBy(*by).agg(F.max("time").alias("t"), F.max_by("hazard", "time").alias("hazard"))
    tail = last.where(F.col("t") < extend_to).select(*by, F.lit(float(extend_to)).alias("time"), "hazard", F.lit(True).alias("extended"))
    return events.unionByName(tail)


def risk_grid(rec: DataFrame, stratum: str) -> DataFrame:
    """Per stratum a row for every distinct time and group ``g``: events ``d_g`` and records at risk ``n_g``."""
    here = rec.groupBy(stratum, "g", "time").agg(F.sum("event").alias("d_g"), F.count(F.lit(1)).alias("m_g"))
    groups = here.select(stratum, "g").distinct()
    grid = here.select(stratum, "time").distinct().join(groups, stratum)
    full = grid.join(here, [stratum, "g", "time"], "left").fillna(0, ["d_g", "m_g"])
    later_first = Window.partitionBy(stratum, "g").orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return full.withColumn("n_g", F.sum("m_g").over(later_first))


def _logrank_solve(pdf: pd.DataFrame, by: str) -> pd.DataFrame:
    pdf = pdf.sort_values("g")
    k = len(pdf)
    o = pdf["observed"].to_numpy()
    e = pdf["expected"].to_numpy()
    if pdf["v"].isna().any():
        # No events in the stratum: nothing to test.
        chisq = 0.0
    else:
        v = np.vstack(pdf["v"].to_numpy())
        x = (o - e)[: k - 1]
        chisq = float(x @ np.linalg.lstsq(v[: k - 1, : k - 1], x, rcond=None)[0])
    out = pd.DataFrame(
        {
            by: pdf[by].to_numpy(),
            "cohort": pdf["g"].astype("int32").to_numpy(),
            "n": pdf["n"].astype("int64").to_numpy(),
            "observed": o.astype(float),
            "expected": e.astype(float),
            "chisq": chisq,
            "df": np.int32(k - 1),
            "p_value": chi2_sf(chisq, k - 1),
        }
    )
    return out


def logrank_test(records: DataFrame, stratum: str = "study", group: str = "cohort") -> DataFrame:
    """Log-rank test of equal survival across the groups of each stratum.

    Over the pooled distinct event times: ``E_g = sum d n_g / n`` and
    ``V_gh = sum d (n - d)/(n - 1) * n_g/n * ([g = h] - n_h/n)`` (0 when n = 1),
    ``chisq = (O - E)' V^-1 (O - E)`` over the first k - 1 groups, ``df = k - 1``.
    Everything up to the k x k matrix per stratum runs on Spark; only the
    final small solve and the chi-square tail run in a grouped pandas step.
    """
    rec = records.where(F.col(group).isNotNull()).select(stratum, F.col(group).alias("g"), "time", "event")
    at_time = Window.partitionBy(stratum, "time")
    full = risk_grid(rec, stratum).withColumn("d", F.sum("d_g").over(at_time)).withColumn("n", F.sum("n_g").over(at_time))
    ev = full.where(F.col("d") > 0)
    oe = ev.groupBy(stratum, "g").agg(
        F.sum("d_g").cast("double").alias("observed"),
        F.sum(F.col("d") * F.col("n_g") / F.col("n")).alias("expected"),
    )
    left = ev.select(stratum, "time", "g", "d", "n", "n_g")
    right = ev.select(stratum, "time", F.col("g").alias("h"), F.col("n_g").alias("n_h"))
    scale = F.when(F.col("n") > 1, F.col("d") * (F.col("n") - F.col("d")) / (F.col("n") - 1)).otherwise(F.lit(0.0))
    term = scale * F.col("n_g") / F.col("n") * (F.when(F.col("g") == F.col("h"), 1.0).otherwise(0.0) - F.col("n_h") / F.col("n"))
    v = left.join(right, [stratum, "time"]).groupBy(stratum, "g", "h").agg(F.sum(term).alias("v"))
    v_rows = v.groupBy(stratum, "g").agg(F.sort_array(F.collect_list(F.struct("h", "v"))).alias("vr")).select(
        stratum, "g", F.transform("vr", lambda s: s["v"]).alias("v")
    )
    sizes = rec.groupBy(stratum, "g").agg(F.count(F.lit(1)).alias("n"))
    per_group = sizes.join(oe, [stratum, "g"], "left").join(v_rows, [stratum, "g"], "left").fillna(0.0, ["observed", "expected"])
    k = F.count(F.lit(1)).over(Window.partitionBy(stratum))
    per_group = per_group.withColumn("__k", k).where(F.col("__k") >= 2).drop("__k")
    schema = f"{stratum} string, cohort int, n long, observed double, expected double, chisq double, df int, p_value double"
    return per_group.groupBy(stratum).applyInPandas(lambda pdf: _logrank_solve(pdf, stratum), schema)


def has_finite_maximum(events: np.ndarray, at_risk: np.ndarray) -> bool:
    """Whether the partial likelihood of group effects has a unique finite maximum.

    Rows are times and columns are groups. A group with an event is compared with
    all groups at risk then. The maximum is unique and finite if and only if such
    comparisons lead from every group to every other.
    """
    reach = np.eye(events.shape[1], dtype=bool) | ((events > 0).T.astype(float) @ (at_risk > 0) > 0)
    for _ in range(len(reach)):
        reach = reach.astype(float) @ reach > 0
    return bool(reach.all())


def partial_likelihood(effects: np.ndarray, events: np.ndarray, at_risk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and information of the log partial likelihood, with Efron's treatment of ties.

    With d events at a time, the r-th of them leaves the risk set reduced by
    r/d of the events' own weight.
    """
    weights = np.exp(effects - effects.max())
    risk, tied = at_risk * weights, events * weights
    d, whole, part = events.sum(axis=1), risk.sum(axis=1), tied.sum(axis=1)
    first, second = falling_sums(d * whole / part, d)
    # Sums over r of 1/s, (r/d)/s, 1/s^2, (r/d)/s^2 and (r/d)^2/s^2, s being the reduced weight.
    a0, b0 = first * d / part, second * (d / part) ** 2
    a1 = (whole * a0 - d) / part
    b1 = (whole * b0 - a0) / part
    b2 = (whole * b1 - a1) / part
    share = risk * a0[:, None] - tied * a1[:, None]
    mixed = (risk * b1[:, None]).T @ tied
    products = (risk * b0[:, None]).T @ risk - mixed - mixed.T + (tied * b2[:, None]).T @ tied
    return (events - share).sum(axis=0), np.diag(share.sum(axis=0)) - products


def fit_hazard_ratios(events: np.ndarray, at_risk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log hazard ratios to the first group and their standard errors, by Newton's method; NaN without a unique maximum."""
    groups = events.shape[1]
    if not has_finite_maximum(events, at_risk):
        return np.full(groups - 1, np.nan), np.full(groups - 1, np.nan)
    effects = np.zeros(groups)
    for _ in range(NEWTON_STEPS):
        gradient, information = partial_likelihood(effects, events, at_risk)
        step = np.linalg.solve(information[1:, 1:], gradient[1:])
        if np.abs(step).max() < 1e-10:
            return effects[1:], np.sqrt(np.diag(np.linalg.inv(information[1:, 1:])))
        effects[1:] += step / max(1.0, np.abs(step).max())
    raise ArithmeticError(f"hazard ratios did not settle in {NEWTON_STEPS} steps")


def hazard_ratios(records: DataFrame, stratum: str = "study", group: str = "cohort", z: float = Z_95) -> DataFrame:
    """Proportional-hazards regression per stratum: each group's hazard relative to the smallest group's.

    The baseline has ratio 1 and no limits. If the likelihood has no unique finite
    maximum, as with a group without events, the other groups have nulls.
    Strata with one group give no rows. Subjects are counted per time and group
    first, so the fit of a stratum reads as many rows as it has distinct event
    times and groups, and its cost doesn't grow with tied events.
    """
    rec = records.where(F.col(group).isNotNull()).select(stratum, F.col(group).alias("g"), "time", "event")
    sizes = rec.groupBy(stratum, "g").agg(F.count(F.lit(1)).alias("n"), F.sum("event").alias("events"))
    other = F.count(F.lit(1)).over(Window.partitionBy(stratum)) > 1
    sizes = sizes.withColumn("other", other).where("other").drop("other")
    died = F.sum("d_g").over(Window.partitionBy(stratum, "time"))
    times = risk_grid(rec, stratum).withColumn("d", died).where("d > 0").select(F.col(stratum).alias("s"), "g", "time", "d_g", "n_g")

    def fit(key: tuple, counts: pd.DataFrame, deaths: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("g")
        cells = deaths.pivot(index="time", columns="g", values=["d_g", "n_g"])
        events, at_risk = (cells[name].to_numpy(float) if len(deaths) else np.zeros((0, len(counts))) for name in ("d_g", "n_g"))
        effects, errors = fit_hazard_ratios(events, at_risk) if len(counts) else (np.zeros(0), np.zeros(0))
        ratio, error = (np.append(first, found)[: len(counts)] for first, found in ((1.0, np.exp(effects)), (np.nan, errors)))
        limits = (ratio * np.exp(-z * error), ratio * np.exp(z * error))
        columns = [counts[stratum], counts["g"], counts["n"], counts["events"], ratio, error, *limits]
        return pd.DataFrame(dict(enumerate(columns)))

    kind = records.schema[stratum].dataType.simpleString()
    schema = f"{stratum} {kind}, cohort int, n long, events long, hazard_ratio double, std_err double, lower double, upper double"
    fitted = sizes.groupBy(stratum).cogroup(times.groupBy("s")).applyInPandas(fit, schema)
    numbers = [F.nanvl(F.col(name), F.lit(None).cast("double")).alias(name) for name in ("hazard_ratio", "std_err", "lower", "upper")]
    return fitted.select(stratum, "cohort", "n", "events", *numbers)
