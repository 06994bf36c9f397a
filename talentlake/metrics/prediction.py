"""Predictive metrics: flight risk and next rating.

Both learn only from data dated on or before a cut-off. The flight-risk
model is an MLlib logistic regression trained on earlier yearly windows
(features on each window's cut-off, label = left within the next year),
so training and scoring are distributed Spark jobs. The rating forecast
is a per-employee least-squares line computed from five sums in one
aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.operators.dedupe import latest_per_key
from talentlake.plans.warehouse import Warehouse

FEATURES = ["tenure_years", "log_salary", "salary_known", "rating", "rating_known", "engagement",
            "engagement_known", "moves_12m", "pay_rise_12m", "reviews_12m"]


def _date(d: str):
    return F.lit(d).cast("date")


def _known_events(wh: Warehouse, cutoff: str) -> DataFrame:
    """Events that took effect by the cut-off, also if they were recorded later:
    a hire entered late is employed all the same."""
    return wh.feeds.distinct_job_events.filter(F.col("effective_date") <= _date(cutoff))


def features_on(wh: Warehouse, cutoff: str) -> DataFrame:
    """Feature rows of everyone employed on ``cutoff`` as known then."""
    ev = _known_events(wh, cutoff)
    per = ev.groupBy("employee_id").agg(
        F.min(F.when(F.col("event_type") == "hire", F.col("effective_date"))).alias("hire_date"),
        F.max(F.when(F.col("event_type") == "exit", F.col("effective_date"))).alias("exit_date"),
        F.count(F.when((F.col("event_type") != "hire")
                       & (F.col("effective_date") > F.add_months(_date(cutoff), -12)), 1)).alias("moves_12m"))
    employed = per.filter(F.col("hire_date").isNotNull() & F.col("exit_date").isNull())
    state = latest_per_key(ev, ["employee_id"], [F.col("effective_date").desc(), F.col("recorded_at").desc(),
                                                 F.col("event_id").desc()]).select(
        F.col("employee_id").alias("_s"), F.col("base_salary").alias("_salary"))
    year_ago = latest_per_key(ev.filter(F.col("effective_date") <= F.add_months(_date(cutoff), -12)),
                              ["employee_id"], [F.col("effective_date").desc(), F.col("recorded_at").desc(),
                                                F.col("event_id").desc()]).select(
        F.col("employee_id").alias("_y"), F.col("base_salary").alias("_salary_before"))
    end = F.lit(f"{cutoff} 23:59:59.999999").cast("timestamp")
    reviews = (wh.feeds.perf_reviews.filter((F.col("review_date") <= _date(cutoff)) & (F.col("submitted_at") <= end))
               .filter(F.col("overall_rating").between(1, 5)))
    reviews = latest_per_key(reviews, ["review_id"], [F.col("submitted_at").desc()])
    last_review = latest_per_key(reviews, ["employee_id"], [F.col("review_date").desc(), F.col("review_id").desc()])
    rating = last_review.select(F.col("employee_id").alias("_r"), F.col("overall_rating").cast("double").alias("_rating"))
    recent = reviews.filter(F.col("review_date") > F.add_months(_date(cutoff), -12)).groupBy(
        F.col("employee_id").alias("_rr")).agg(F.count(F.lit(1)).alias("_reviews"))
    answers = (wh.feeds.engagement_surveys.dropDuplicates(["response_id"])
               .filter((F.col("submitted_at") <= end) & (F.col("factor") == "engagement")
                       & F.col("score").between(0, 10) & F.col("employee_id").isNotNull()))
    engaged = latest_per_key(answers, ["employee_id"], [F.col("submitted_at").desc(), F.col("response_id").desc()]) \
        .select(F.col("employee_id").alias("_g"), F.col("score").cast("double").alias("_eng"))
    df = (employed.join(state, F.col("employee_id") == F.col("_s"), "left")
          .join(year_ago, F.col("employee_id") == F.col("_y"), "left")
          .join(rating, F.col("employee_id") == F.col("_r"), "left")
          .join(recent, F.col("employee_id") == F.col("_rr"), "left")
          .join(engaged, F.col("employee_id") == F.col("_g"), "left"))
    salary = F.col("_salary").cast("double")
    rise = F.when(F.col("_salary_before") > 0, salary / F.col("_salary_before").cast("double") - 1)
    return df.select(
        "employee_id",
        (F.datediff(_date(cutoff), F.col("hire_date")) / 365.25).alias("tenure_years"),
        F.coalesce(F.log1p(F.when(salary > 0, salary)), F.lit(0.0)).alias("log_salary"),
        F.coalesce(salary > 0, F.lit(False)).cast("double").alias("salary_known"),
        F.coalesce(F.col("_rating"), F.lit(3.0)).alias("rating"),
        F.col("_rating").isNotNull().cast("double").alias("rating_known"),
        F.coalesce(F.col("_eng"), F.lit(5.0)).alias("engagement"),
        F.col("_eng").isNotNull().cast("double").alias("engagement_known"),
        F.col("moves_12m").cast("double"), F.coalesce(rise, F.lit(0.0)).alias("pay_rise_12m"),
        F.coalesce(F.col("_reviews"), F.lit(0)).cast("double").alias("reviews_12m"))


def exits_between(wh: Warehouse, start: str, end: str) -> DataFrame:
    """Employees with an exit effective in (start, end]."""
    ev = _known_events(wh, end)
    return (ev.filter((F.col("event_type") == "exit") & (F.col("effective_date") > _date(start)))
            .select(F.col("employee_id").alias("_x")).distinct().withColumn("_left", F.lit(1.0)))


def flight_risk_score(wh: Warehouse, cutoff: str = "2024-12-31", windows: int = 3) -> DataFrame:
    """Probability that each employee employed on ``cutoff`` leaves within a
    year. Training windows end one, two, ... years before the cut-off;
    their labels are exits up to the cut-off, so nothing later is used."""
    c = dt.date.fromisoformat(cutoff)
    train = None
    for k in range(1, windows + 1):
        start = c.replace(year=c.year - k).isoformat()
        stop = c.replace(year=c.year - k + 1).isoformat()
        rows = features_on(wh, start).join(exits_between(wh, start, stop),
                                           F.col("employee_id") == F.col("_x"), "left")
        rows = rows.withColumn("label", F.coalesce(F.col("_left"), F.lit(0.0))).drop("_x", "_left")
        train = rows if train is None else train.unionByName(rows)
    return score(features_on(wh, cutoff), risk_model().fit(train))


def risk_model() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])


def score(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Each employee's risk under the fitted model, as a plain expression of its
    weights: tasks then need ten numbers instead of the model and all it refers to."""
    _, scaler, regression = model.stages
    weights = [float(w / s) if s > 0 else 0.0 for w, s in zip(regression.coefficients, scaler.std)]
    margin = sum((F.col(name) * w for name, w in zip(FEATURES, weights)), F.lit(float(regression.intercept)))
    return rows.select("employee_id", (1 / (1 + F.exp(-margin))).alias("risk"))


def performance_prediction(wh: Warehouse, cutoff: str = "2025-01-01", target: str = "2025-12-15") -> DataFrame:
    """Least-squares line of rating against review date per employee,
    evaluated at ``target`` and clipped to 1..5. Days are measured from the
    cut-off to keep the sums well conditioned."""
    rated = wh.performance_fact.filter(F.col("overall_rating").isNotNull()
                                       & (F.col("review_date") < _date(cutoff)))
    x = F.datediff(F.col("review_date"), _date(cutoff)).cast("double")
    y = F.col("overall_rating").cast("double")
    s = rated.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("review_date").alias("dates"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"))
    s = s.filter(F.col("dates") >= 2)
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    x0 = float((dt.date.fromisoformat(target) - dt.date.fromisoformat(cutoff)).days)
    pred = intercept + slope * F.lit(x0)
    return s.select("employee_id", F.col("n").cast("int").alias("reviews"),
                    F.least(F.greatest(pred, F.lit(1.0)), F.lit(5.0)).alias("predicted_rating"))
