"""Survival jobs over right-censored follow-up records of clinical studies.

Records are ``survival_obs`` rows with a valid time and event flag, a
repeated ``obs_id`` counted once. Curves are fitted per study for cohort 1,
or per (study, cohort) for every non-null cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import survival as sv
from tessera.operators.tables import summarize_columns
from tessera.sources.tables import load_table

STRATA = ["study", "cohort"]
HAZARD_HORIZON = 250.0
APPROX_ACCURACY = 10_000

_RECORDS = """
    SELECT DISTINCT obs_id, study, cohort, CAST(time AS DOUBLE) AS time, CAST(delta AS INTEGER) AS event
    FROM survival_obs WHERE time IS NOT NULL AND time >= 0 AND delta IN (0, 1)
"""

SURVIVAL_RECORDS_SQL = f"SELECT obs_id, study, cohort, time, event FROM ({_RECORDS})"


def _risk_sql(by: str, where: str) -> str:
    return f"""
    SELECT {by}, time,
           CAST(sum(n_here) OVER (PARTITION BY {by} ORDER BY time DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS n_risk,
           n_event, n_censor
    FROM (SELECT {by}, time, CAST(sum(event) AS BIGINT) AS n_event,
                 CAST(count(*) - sum(event) AS BIGINT) AS n_censor, count(*) AS n_here
          FROM ({_RECORDS}) WHERE {where} GROUP BY {by}, time)
    """


def _curve_sql(by: str, where: str) -> str:
    return f"""
    SELECT *, CASE WHEN surv > 0 THEN surv * sqrt(gw) END AS std_err,
           CASE WHEN surv > 0 THEN surv * exp(-{sv.Z_95} * sqrt(gw)) END AS lower,
           CASE WHEN surv > 0 THEN least(1.0, surv * exp({sv.Z_95} * sqrt(gw))) END AS upper
    FROM (SELECT *,
                 product(1.0 - n_event / n_risk) OVER w AS surv,
                 sum(CASE WHEN n_risk > n_event THEN n_event / (n_risk * (n_risk - n_event)) END) OVER w AS gw
          FROM ({_risk_sql(by, where)})
          WINDOW w AS (PARTITION BY {by} ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    """


_COHORT_1 = _curve_sql("study", "cohort = 1")
_STRATIFIED = _curve_sql("study, cohort", "cohort IS NOT NULL")

SURVIVAL_RISK_TABLE_SQL = f"SELECT study, cohort, time, n_risk, n_event, n_censor FROM ({_risk_sql('study, cohort', 'cohort IS NOT NULL')})"

KM_COHORT_CURVE_SQL = f"""
SELECT study, time, n_risk, n_event, n_censor, surv, std_err, lower, upper FROM ({_COHORT_1})
"""

KM_EVENT_TABLE_SQL = f"""
SELECT study, time, n_risk, n_event, surv, std_err, lower, upper FROM ({_COHORT_1}) WHERE n_event > 0
"""

KM_STRATIFIED_SQL = f"""
SELECT study, cohort, time, n_risk, n_event, n_censor, surv, std_err, lower, upper FROM ({_STRATIFIED})
"""

KM_PLOT_POINTS_SQL = f"""
SELECT study, cohort, false AS origin, time, surv, upper, lower, n_censor FROM ({_STRATIFIED})
UNION ALL
SELECT DISTINCT study, cohort, true, 0.0, 1.0, 1.0, 1.0, CAST(0 AS BIGINT) FROM ({_STRATIFIED})
"""

KM_CENSOR_MARKS_SQL = f"SELECT study, cohort, time, surv, n_censor FROM ({_STRATIFIED}) WHERE n_censor > 0"

CUMULATIVE_HAZARD_SQL = f"""
WITH h AS (SELECT study, time, CASE WHEN surv > 0 THEN -ln(surv) ELSE 'inf'::DOUBLE END AS hazard
           FROM ({_COHORT_1}) WHERE n_event > 0)
SELECT study, time, hazard, false AS extended FROM h
UNION ALL
SELECT study, {HAZARD_HORIZON}, arg_max(hazard, time), true FROM h GROUP BY study HAVING max(time) < {HAZARD_HORIZON}
"""

NELSON_AALEN_HAZARD_SQL = f"""
SELECT study, time, hazard FROM (
    SELECT study, time, n_event,
           sum(n_event / n_risk) OVER (PARTITION BY study ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hazard
    FROM ({_risk_sql('study', 'cohort = 1')})) WHERE n_event > 0
"""

KM_MEDIAN_SQL = f"""
WITH c AS ({_STRATIFIED}),
long AS (
    SELECT study, cohort, time, 'surv' AS curve, surv AS value FROM c
    UNION ALL SELECT study, cohort, time, 'lower', lower FROM c
    UNION ALL SELECT study, cohort, time, 'upper', upper FROM c),
low AS (SELECT * FROM long WHERE value IS NOT NULL AND value < 0.5 + {sv.MEDIAN_TOLERANCE}),
f AS (SELECT study, cohort, curve, min(time) AS t1, arg_min(value, time) AS v1 FROM low GROUP BY study, cohort, curve),
nxt AS (
    SELECT l.study, l.cohort, l.curve, min(l.time) AS t2 FROM low l JOIN f USING (study, cohort, curve)
    WHERE l.time > f.t1 AND l.value < f.v1 GROUP BY l.study, l.cohort, l.curve),
m AS (
    SELECT f.study, f.cohort, f.curve,
           CASE WHEN abs(f.v1 - 0.5) < {sv.MEDIAN_TOLERANCE} AND nxt.t2 IS NOT NULL THEN (f.t1 + nxt.t2) / 2 ELSE f.t1 END AS m
    FROM f LEFT JOIN nxt USING (study, cohort, curve)),
sizes AS (SELECT study, cohort, max(n_risk) AS n, sum(n_event) AS events FROM c GROUP BY study, cohort)
SELECT s.study, s.cohort, CAST(s.n AS BIGINT) AS n, CAST(s.events AS BIGINT) AS events,
       max(CASE WHEN m.curve = 'surv' THEN m.m END) AS median,
       max(CASE WHEN m.curve = 'lower' THEN m.m END) AS lower,
       max(CASE WHEN m.curve = 'upper' THEN m.m END) AS upper
FROM sizes s LEFT JOIN m USING (study, cohort)
GROUP BY s.study, s.cohort, s.n, s.events
"""

SURVIVAL_TIME_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT study, '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min,
       CAST(quantile_cont({c}, 0.25) AS DOUBLE) AS q1, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median,
       CAST(avg({c}) AS DOUBLE) AS mean, CAST(quantile_cont({c}, 0.75) AS DOUBLE) AS q3,
       CAST(max({c}) AS DOUBLE) AS max, CAST(count(*) - count({c}) AS BIGINT) AS n_null
FROM (SELECT DISTINCT * FROM survival_obs) GROUP BY study"""
    for c in ("cohort", "time", "delta")
)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.survival_records(load_table(spark, data_dir, "survival_obs"))


def _cohort_1_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    records = _records(spark, data_dir).where(F.col("cohort") == 1)
    return sv.kaplan_meier(sv.risk_table(records, ["study"]), ["study"])


def _stratified_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    records = _records(spark, data_dir).where(F.col("cohort").isNotNull())
    return sv.kaplan_meier(sv.risk_table(records, STRATA), STRATA)


def survival_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean right-censored records, one per subject."""
    return _records(spark, data_dir)


def survival_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """At-risk, event and censoring counts per study, cohort and time."""
    return sv.risk_table(_records(spark, data_dir).where(F.col("cohort").isNotNull()), STRATA)


def km_cohort_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier curve with 95% bounds for cohort 1 of every study."""
    return _cohort_1_curve(spark, data_dir).select(
        "study", "time", "n_risk", "n_event", "n_censor", "surv", "std_err", "lower", "upper"
    )


def km_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort-1 curve at event times only."""
    return sv.event_table(_cohort_1_curve(spark, data_dir)).select(
        "study", "time", "n_risk", "n_event", "surv", "std_err", "lower", "upper"
    )


def km_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate curve with 95% bounds for every cohort of every study."""
    return _stratified_curve(spark, data_dir).select(
        *STRATA, "time", "n_risk", "n_event", "n_censor", "surv", "std_err", "lower", "upper"
    )


def km_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survival with 95% limits per study and cohort."""
    return sv.median_survival(_stratified_curve(spark, data_dir), STRATA)


def km_plot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-curve points with an origin per curve, for plotting."""
    return sv.curve_points(_stratified_curve(spark, data_dir), STRATA)


def km_censor_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curve points where subjects were censored."""
    return sv.censor_points(_stratified_curve(spark, data_dir), STRATA)


def logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test of equal survival across the cohorts of each study."""
    return sv.logrank_test(_records(spark, data_dir))


def cohort_hazard_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard of each cohort relative to the study's first one, with 95% limits."""
    return sv.hazard_ratios(_records(spark, data_dir))


def cumulative_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """-ln S(t) of cohort 1 at event times, extended to week 250."""
    return sv.cumulative_hazard(_cohort_1_curve(spark, data_dir), ["study"], extend_to=HAZARD_HORIZON)


def nelson_aalen_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nelson-Aalen cumulative hazard of cohort 1 at event times."""
    records = _records(spark, data_dir).where(F.col("cohort") == 1)
    table = sv.risk_table(records, ["study"])
    return sv.cumulative_hazard(table, ["study"], method="nelson_aalen").drop("extended")


def _subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "survival_obs").dropDuplicates(["obs_id"])


def survival_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per study: min, quartiles, mean, max and missing count of cohort, time
    and delta (censoring ignored; the mean of time is the plain mean follow-up)."""
    return summarize_columns(_subjects(spark, data_dir), ["cohort", "time", "delta"], by=["study"])


def survival_time_quartiles_approx(spark: SparkSession, data_dir: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate follow-up quartiles per study in one bounded-memory pass;
    each is an observed time whose rank is within m/accuracy of the exact one."""
    q = F.percentile_approx("time", [0.25, 0.5, 0.75], accuracy)
    return (
        _subjects(spark, data_dir)
        .where(F.col("time").isNotNull())
        .groupBy("study")
        .agg(q.alias("q"))
        .select("study", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    )
