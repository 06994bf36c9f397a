"""Engagement survey metrics: eNPS, engagement, work-life balance and the
diversity and inclusion index.

Answers are deduplicated on response_id and limited to the 0-10 scale
before any measure is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.metrics.workforce import active_rows, with_employee_version
from talentlake.operators.dedupe import latest_per_key
from talentlake.plans.warehouse import Warehouse

# Factor weights of the work-life balance index.
WORK_LIFE_WEIGHTS = {"work_life_balance": 0.5, "manager_support": 0.3, "engagement": 0.2}


def valid_answers(wh: Warehouse, factor: str | None = None) -> DataFrame:
    s = wh.feeds.engagement_surveys.dropDuplicates(["response_id"])
    s = s.filter(F.col("score").between(0, 10))
    return s.filter(F.col("factor") == factor) if factor else s


def enps(wh: Warehouse) -> DataFrame:
    a = valid_answers(wh, "enps")
    out = a.groupBy("survey_id").agg(
        F.count(F.lit(1)).alias("responses"),
        D.count_true(F.col("score") >= 9).alias("promoters"),
        D.count_true(F.col("score") <= 6).alias("detractors"))
    return out.withColumn("enps", (F.col("promoters") - F.col("detractors")) * 100.0 / F.col("responses"))


def engagement_score(wh: Warehouse) -> DataFrame:
    """One answer per person and wave (their latest); anonymous answers count singly."""
    a = valid_answers(wh, "engagement")
    person = F.coalesce(F.col("employee_id"), F.concat(F.lit("#"), F.col("response_id").cast("string")))
    a = a.withColumn("_person", person)
    latest = latest_per_key(a, ["survey_id", "_person"],
                            [F.col("submitted_at").desc(), F.col("response_id").desc()])
    return latest.groupBy("survey_id").agg(F.count(F.lit(1)).alias("respondents"),
                                           D.mean(F.col("score")).alias("avg_engagement"))


def latest_satisfaction(wh: Warehouse) -> DataFrame:
    a = valid_answers(wh, "engagement").filter(F.col("employee_id").isNotNull())
    latest = latest_per_key(a, ["employee_id"], [F.col("submitted_at").desc(), F.col("response_id").desc()])
    return latest.agg(F.count(F.lit(1)).alias("employees"), D.mean(F.col("score")).alias("avg_latest_score"))


def work_life_balance_index(wh: Warehouse, weights: dict[str, float] = WORK_LIFE_WEIGHTS) -> DataFrame:
    a = valid_answers(wh).filter(F.col("factor").isin(*weights))
    means = a.groupBy("survey_id").agg(*[
        D.mean(F.when(F.col("factor") == f, F.col("score"))).alias(f"{f}_mean") for f in weights])
    num = sum((F.coalesce(F.col(f"{f}_mean") * w, F.lit(0.0)) for f, w in weights.items()), F.lit(0.0))
    den = sum((F.when(F.col(f"{f}_mean").isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
               for f, w in weights.items()), F.lit(0.0))
    return means.select("survey_id", *[f"{f}_mean" for f in ("work_life_balance", "manager_support", "engagement")],
                        F.when(den > 0, num / den).alias("composite_index"))


def wave_date(survey_id: F.Column) -> F.Column:
    """End of the month a wave SRV-yyyy-MM is named after."""
    return F.last_day(F.to_date(F.concat(F.substring(survey_id, 5, 7), F.lit("-01"))))


def diversity_inclusion_index(wh: Warehouse) -> DataFrame:
    """Blau diversity (1 - sum of squared shares) of gender and ethnicity on
    each wave's month end, with the wave's inclusion score."""
    answers = valid_answers(wh)
    waves = answers.select("survey_id").distinct().withColumn("snapshot_date", wave_date(F.col("survey_id")))
    inclusion = answers.filter(F.col("factor") == "inclusion").groupBy("survey_id").agg(
        (D.mean(F.col("score")) / 10).alias("inclusion_score"))
    dates = waves.select("snapshot_date").distinct()
    rows = active_rows(wh).join(F.broadcast(dates), "snapshot_date", "left_semi")
    rows = with_employee_version(rows, wh, {"gender": "_g", "ethnicity": "_e"})

    def blau(col: str, out: str) -> DataFrame:
        counts = rows.groupBy("snapshot_date", F.coalesce(F.col(col), F.lit("Unknown")).alias("_v")).agg(
            F.count(F.lit(1)).alias("_n"))
        return counts.groupBy("snapshot_date").agg(
            (1 - F.sum(F.col("_n") * F.col("_n")).cast("double") / F.pow(F.sum("_n").cast("double"), 2)).alias(out))

    df = (waves.join(blau("_g", "gender_diversity"), "snapshot_date", "left")
          .join(blau("_e", "ethnicity_diversity"), "snapshot_date", "left")
          .join(inclusion, "survey_id", "left"))
    comp = (F.col("gender_diversity") + F.col("ethnicity_diversity") + F.col("inclusion_score")) / 3
    return df.select("survey_id", "gender_diversity", "ethnicity_diversity", "inclusion_score",
                     comp.alias("composite_index"))
