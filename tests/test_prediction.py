"""The predictive metrics learn nothing from data after their cut-off and
rank actual leavers above stayers."""

import os
import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from talentlake.metrics import prediction
from talentlake.plans.warehouse import Warehouse
from talentlake.sources.feeds import HR_FEEDS


def _copy_with_changed_future(spark, src):
    """A feed folder where every job event and review dated after 2024
    is altered (made-up changes) and the other feeds are linked as they are."""
    out = tempfile.mkdtemp(prefix="future-")
    for name in HR_FEEDS:
        if name not in ("job_events", "perf_reviews"):
            os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
    ev = spark.read.parquet(os.path.join(src, "job_events.parquet"))
    late = F.col("effective_date") > F.lit("2024-12-31").cast("date")
    ev = ev.withColumn("event_type", F.when(late, F.lit("exit")).otherwise(F.col("event_type")))
    ev.write.parquet(os.path.join(out, "job_events.parquet"))
    rv = spark.read.parquet(os.path.join(src, "perf_reviews.parquet"))
    rv = rv.withColumn("overall_rating", F.when(F.col("review_date") >= F.lit("2025-01-01").cast("date"),
                                                F.lit(1.0).cast("decimal(4,2)")).otherwise(F.col("overall_rating")))
    rv.write.parquet(os.path.join(out, "perf_reviews.parquet"))
    return out


def test_future_rows_do_not_change_predictions(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    changed = _copy_with_changed_future(spark, src)
    a = {r.employee_id: r.risk for r in prediction.flight_risk_score(Warehouse(spark, src)).collect()}
    b = {r.employee_id: r.risk for r in prediction.flight_risk_score(Warehouse(spark, changed)).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
    p = prediction.performance_prediction(Warehouse(spark, src)).collect()
    q = prediction.performance_prediction(Warehouse(spark, changed)).collect()
    assert sorted(map(tuple, p)) == sorted(map(tuple, q))


def test_everyone_employed_on_the_day_has_a_risk(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    dated = wh.feeds.job_events.where("effective_date <= date'2024-12-31'").select("employee_id", "event_type").distinct().collect()
    hired, left = ({r.employee_id for r in dated if r.event_type == kind} for kind in ("hire", "exit"))
    assert sorted(r.employee_id for r in prediction.flight_risk_score(wh).collect()) == sorted(hired - left)


def test_flight_risk_ranks_leavers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    wh = Warehouse(spark, root)
    risk = prediction.flight_risk_score(wh)
    left = (wh.feeds.distinct_job_events.filter((F.col("event_type") == "exit")
                                                & (F.year("effective_date") == 2025))
            .select(F.col("employee_id").alias("_x")).distinct())
    scored = risk.join(left, F.col("employee_id") == F.col("_x"), "left").select(
        "risk", F.col("_x").isNotNull().cast("double").alias("label"))
    if scored.filter("label = 1").count() >= 100:
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
        assert auc >= 0.55, auc


def test_rating_line_matches_hand_fit(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    got = {r.employee_id: r.predicted_rating for r in prediction.performance_prediction(wh).collect()}
    rated = wh.performance_fact.filter(F.col("overall_rating").isNotNull()
                                       & (F.col("review_date") < F.lit("2025-01-01").cast("date"))).collect()
    import datetime as dt
    import numpy as np
    by = {}
    for r in rated:
        by.setdefault(r.employee_id, []).append(((r.review_date - dt.date(2025, 1, 1)).days, float(r.overall_rating)))
    for emp, pts in by.items():
        if len({x for x, _ in pts}) < 2:
            assert emp not in got
            continue
        slope, icpt = np.polyfit([x for x, _ in pts], [y for _, y in pts], 1)
        want = min(5.0, max(1.0, icpt + slope * (dt.date(2025, 12, 15) - dt.date(2025, 1, 1)).days))
        assert abs(got[emp] - want) < 1e-6


def test_risk_is_the_probability_of_the_model(spark, capsys):
    rows = [(f"E{i}", *[float((i * k) % 7) for k in range(1, len(prediction.FEATURES))], 1.0, float(i % 3 == 0)) for i in range(40)]
    rows = spark.createDataFrame(rows, ["employee_id", *prediction.FEATURES, "label"])
    model = prediction.risk_model().fit(rows)
    expected = {r.employee_id: r.probability[1] for r in model.transform(rows).collect()}
    scored = prediction.score(rows, model)
    capsys.readouterr()
    scored.explain()
    assert "UDF" not in capsys.readouterr().out
    assert {r.employee_id: r.risk for r in scored.collect()} == pytest.approx(expected)
