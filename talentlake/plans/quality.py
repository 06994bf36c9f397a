"""Data quality checks over the raw feeds: batch validation, quarantine
gates, orphan references, duplicate keys, row rules, completeness and
batch reconciliation.

Every check is a scan with aggregates (one pass per feed where possible)
or an anti-join against the distinct parent ids; nothing is collected to
the driver except, in :func:`log_issues`, the number of issues per rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from talentlake.functions import cleaning as C
from talentlake.functions import derived as D
from talentlake.operators.dedupe import latest_per_key
from talentlake.plans.facts import latest_reviews
from talentlake.sources.feeds import HR_FEEDS, Feeds

AS_OF = "2025-12-31"


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


# ------------------------------------------------------------------ batch validation

def validate_employee_batch(hris: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Issue rows (rule, record_id, employee_id) for a batch of extracts."""
    day = F.lit(as_of).cast("date")
    dup_ids = hris.groupBy("record_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(
        F.col("record_id").alias("_dup"))
    distinct = hris.dropDuplicates(["record_id"])
    employees = hris.filter(F.col("employee_id").isNotNull()).select(F.col("employee_id").alias("_emp")).distinct()
    birth = C.parse_date(F.col("date_of_birth"))
    rows = (distinct.join(dup_ids, F.col("record_id") == F.col("_dup"), "left")
            .join(employees, F.col("manager_id") == F.col("_emp"), "left"))
    rules = F.array_compact(F.array(
        F.when(F.col("_dup").isNotNull(), F.lit("duplicate_record")),
        F.when(F.col("employee_id").isNull(), F.lit("missing_employee_id")),
        F.when(F.col("termination_date") < F.col("hire_date"), F.lit("termination_before_hire")),
        F.when(F.col("hire_date") > day, F.lit("hire_after_as_of")),
        F.when(birth > F.add_months(day, -16 * 12), F.lit("under_16")),
        F.when(F.col("manager_id").isNotNull() & F.col("_emp").isNull(), F.lit("orphan_manager"))))
    return rows.select(F.explode(rules).alias("rule"), "record_id", "employee_id")


EMPLOYEE_RULES = ("duplicate_record", "missing_employee_id", "termination_before_hire", "hire_after_as_of", "under_16", "orphan_manager")


class BatchRejected(ValueError):
    """A batch has issues that a load must not carry on."""


def log_issues(issues: DataFrame, path: str, tolerated: Sequence[str] = ("duplicate_record",)) -> dict[str, int]:
    """Append ``issues`` to the log at ``path`` and return their number by rule.

    They are counted while they are written, so the batch is validated once.
    Raises ``BatchRejected`` if a rule other than the ``tolerated`` ones is broken;
    the log is complete by then."""
    seen = Observation("employee batch issues")
    counted = issues.observe(seen, *[F.count_if(F.col("rule") == rule).alias(rule) for rule in EMPLOYEE_RULES])
    counted.withColumn("logged_at", F.current_timestamp()).write.mode("append").parquet(path)
    counts = {rule: n for rule, n in seen.get.items() if n}
    blocking = {rule: n for rule, n in counts.items() if rule not in tolerated}
    if blocking:
        raise BatchRejected(f"employee batch rejected, see {path}: {blocking}")
    return counts


# ------------------------------------------------------------------ review quarantine

def check_reviews(perf_reviews: DataFrame, job_events: DataFrame) -> DataFrame:
    """The latest submission of every review with the rules it breaks in ``violations``."""
    latest = latest_reviews(perf_reviews)
    hired = (job_events.filter(F.col("event_type") == "hire").select(F.col("employee_id").alias("_hired"))
             .distinct())
    df = latest.join(hired, F.col("employee_id") == F.col("_hired"), "left")
    violations = F.array_compact(F.array(
        F.when((F.col("overall_rating") < 1) | (F.col("overall_rating") > 5), F.lit("rating_range")),
        F.when(F.col("period_start") > F.col("period_end"), F.lit("period_order")),
        F.when(F.col("employee_id").isNotNull() & F.col("_hired").isNull(), F.lit("unknown_employee")),
        F.when(F.col("goals_met") > F.col("goals_set"), F.lit("goals_met_above_set"))))
    return df.select(*latest.columns, violations.alias("violations"))


def quarantine_invalid_reviews(perf_reviews: DataFrame, job_events: DataFrame, good: str, quarantined: str) -> DataFrame:
    """Write reviews that keep all rules to ``good`` and the others, with the rules they
    break, to ``quarantined``; returns the verdict on each review as the two tables hold it."""
    checked = check_reviews(perf_reviews, job_events)
    checked.where(F.size("violations") == 0).drop("violations").write.parquet(good)
    checked.where(F.size("violations") > 0).write.parquet(quarantined)
    read = perf_reviews.sparkSession.read
    none = F.array().cast("array<string>").alias("violations")
    return (read.parquet(good).select("review_id", "employee_id", F.lit(False).alias("is_quarantined"), none)
            .unionByName(read.parquet(quarantined).select("review_id", "employee_id", F.lit(True).alias("is_quarantined"), "violations")))


# ------------------------------------------------------------------ foreign keys

# (child table, column, parent kind) checked for orphans.
FOREIGN_KEYS = (
    ("job_events", "department_id", "department"), ("job_events", "previous_department_id", "department"),
    ("job_events", "position_id", "position"), ("job_events", "location_id", "location"),
    ("job_events", "manager_id", "employee"), ("perf_reviews", "employee_id", "employee"),
    ("perf_reviews", "reviewer_id", "employee"), ("training_enrolments", "employee_id", "employee"),
    ("requisitions", "position_id", "position"), ("requisitions", "department_id", "department"),
    ("requisitions", "location_id", "location"), ("requisitions", "hired_employee_id", "employee"),
    ("policy_sales", "channel_id", "channel"), ("policy_sales", "agent_id", "employee"),
    ("channel_periods", "channel_id", "channel"), ("org_units", "parent_department_id", "department"),
    ("org_units", "head_employee_id", "employee"), ("sales_channels", "parent_channel_id", "channel"),
    ("sales_channels", "manager_employee_id", "employee"),
    ("job_positions", "reports_to_position_id", "position"),
)


PARENTS = {"department": ("org_units", "department_id"), "position": ("job_positions", "position_id"), "location": ("work_sites", "location_id"),
           "channel": ("sales_channels", "channel_id"), "employee": ("hris_employees", "employee_id")}


def check_foreign_keys(feeds: Feeds) -> DataFrame:
    """Orphan values per reference.

    All references of a feed are read in one scan and those of all feeds counted
    together, so a task holds one table of counts, and only distinct values meet
    the ids of all parents, in one anti-join."""
    ids = _union([getattr(feeds, table).select(F.lit(kind).alias("of"), F.col(column).alias("id")) for kind, (table, column) in PARENTS.items()]).distinct()
    used = []
    for table in dict.fromkeys(table for table, _, _ in FOREIGN_KEYS):
        references = F.array(*[F.struct(F.lit(f"{table}.{column}").alias("reference"), F.lit(kind).alias("kind"), F.col(column).alias("value"))
                               for of, column, kind in FOREIGN_KEYS if of == table])
        used.append(getattr(feeds, table).select(F.inline(references)).where("value is not null"))
    counts = _union(used).groupBy("reference", "kind", "value").agg(F.count(F.lit(1)).alias("row_count"))
    orphan = (F.col("kind") == F.col("of")) & (F.col("value") == F.col("id"))
    return counts.join(ids, orphan, "left_anti").select("reference", "value", "row_count")


# ------------------------------------------------------------------ unique keys

NATURAL_KEYS = {
    "hris_employees": ("employee_id", "effective_date"), "job_events": ("event_id",),
    "requisitions": ("requisition_id", "updated_at"), "perf_reviews": ("review_id", "submitted_at"),
    "training_enrolments": ("enrolment_id",), "engagement_surveys": ("response_id",),
    "policy_sales": ("policy_number",), "org_units": ("department_id", "effective_date"),
    "job_positions": ("position_id", "effective_date"), "work_sites": ("location_id", "updated_at"),
    "sales_channels": ("channel_id", "effective_date"),
    "channel_periods": ("channel_id", "period_start", "aggregation_level", "product_id"),
}


def key_text(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType.simpleString()
    if dtype.startswith("timestamp"):
        return F.date_format(F.col(col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.col(col).cast("string")


def _marked(df: DataFrame) -> list[Column]:
    """All columns in a form that tells nulls apart when hashed, as a plain hash skips them."""
    return [F.coalesce(F.to_json(F.struct(F.col(c))), F.lit("-")) if isinstance(df.schema[c].dataType, (ArrayType, StructType)) else
            F.struct(F.col(c).isNull(), F.col(c)) for c in df.columns]


def check_unique_keys(feeds: Feeds) -> DataFrame:
    """Keys held by several different rows.

    Rows are told apart by a 128-bit digest, so only keys and digests are shuffled."""
    parts = []
    for table, keys in NATURAL_KEYS.items():
        df = getattr(feeds, table)
        digest = F.struct(F.xxhash64(*_marked(df)), F.xxhash64(F.lit(1), *_marked(df))).alias("digest")
        distinct = df.dropna(subset=list(keys)).select(*keys, digest).distinct()
        dup = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
        parts.append(dup.select(F.lit(table).alias("table_name"),
                                F.concat_ws("|", *[key_text(df, k) for k in keys]).alias("key_value"),
                                "row_count"))
    return _union(parts)


# ------------------------------------------------------------------ row rules

def row_rules(as_of: str = AS_OF) -> dict[str, dict[str, Column]]:
    day = F.lit(as_of).cast("date")
    rates = ("conversion_rate", "digital_conversion_rate", "customer_retention_rate",
             "complaint_resolution_rate", "policy_lapse_rate")
    scores = ("customer_satisfaction_score", "service_quality_score")
    return {
        "hris_employees": {
            "termination_after_hire": F.col("termination_date") >= F.col("hire_date"),
            "hired_by_as_of": F.col("hire_date") <= day,
            "age_16": C.parse_date(F.col("date_of_birth")) <= F.add_months(day, -16 * 12)},
        "job_events": {
            "salary_not_negative": F.col("base_salary") >= 0,
            "total_at_least_base": F.col("total_compensation") >= F.col("base_salary")},
        "perf_reviews": {
            "rating_range": F.col("overall_rating").between(1, 5),
            "period_order": F.col("period_start") <= F.col("period_end")},
        "training_enrolments": {"hours_not_negative": F.col("training_hours") >= 0},
        "job_positions": {"max_at_least_min": F.col("max_salary") >= F.col("min_salary")},
        "channel_periods": {
            "rates_0_100": reduce(lambda a, b: a & b, [F.col(r).between(0, 100) for r in rates]),
            "scores_1_5": reduce(lambda a, b: a & b, [F.col(s).between(1, 5) for s in scores])},
        "sales_channels": {"closure_after_launch": F.col("closure_date") >= F.col("launch_date")},
    }


def check_row_rules(feeds: Feeds, as_of: str = AS_OF) -> DataFrame:
    """Failed and checked rows per rule; one aggregate pass per feed."""
    parts = []
    for table, rules in row_rules(as_of).items():
        agg = getattr(feeds, table).agg(F.count(F.lit(1)).alias("checked_rows"),
                                        *[D.count_true(~cond).alias(name) for name, cond in rules.items()])
        stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("failed_rows"))
                                      for name in rules]))
        parts.append(agg.select(F.lit(table).alias("table_name"), stacked.alias("_r"), "checked_rows")
                     .select("table_name", "_r.rule", "_r.failed_rows", "checked_rows"))
    return _union(parts)


# ------------------------------------------------------------------ completeness

def quality_scorecard(feeds: Feeds, threshold: float = 95.0) -> DataFrame:
    """Completeness of every column of every feed; one scan per feed."""
    parts = []
    for table in HR_FEEDS:
        df = getattr(feeds, table)
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn{i}").alias("non_null"))
                                      for i, c in enumerate(cols)]))
        parts.append(agg.select(F.lit(table).alias("table_name"), F.col("_rows").alias("row_count"),
                                stacked.alias("_c")).select("table_name", "_c.column_name", "row_count", "_c.non_null"))
    df = _union(parts)
    completeness = F.when(F.col("row_count") > 0, F.col("non_null") * 100.0 / F.col("row_count"))
    return df.select("table_name", "column_name", "row_count", "non_null", completeness.alias("completeness"),
                     (completeness < threshold).alias("alert"))


# ------------------------------------------------------------------ reconciliation

def batch_lineage(hris: DataFrame) -> DataFrame:
    """Rows per extract batch at each step from landing to dimension versions."""
    batch = [F.col("source_system"), F.to_date("extracted_at").alias("extract_date")]
    landed = hris.groupBy(*batch).agg(F.count(F.lit(1)).alias("bronze_rows"))
    distinct = hris.dropDuplicates()
    keyed = distinct.filter(F.col("employee_id").isNotNull() & F.col("hire_date").isNotNull())
    chosen = latest_per_key(keyed, ["employee_id", "effective_date"],
                            [F.col("extracted_at").desc(), F.col("record_id").desc()])
    counts = [distinct.groupBy(*batch).agg(F.count(F.lit(1)).alias("distinct_rows")),
              keyed.groupBy(*batch).agg(F.count(F.lit(1)).alias("keyed_rows")),
              chosen.groupBy(*batch).agg(F.count(F.lit(1)).alias("chosen_rows"))]
    df = landed
    for c in counts:
        df = df.join(c, ["source_system", "extract_date"], "left")
    return df.select("source_system", "extract_date", "bronze_rows",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("distinct_rows", "keyed_rows", "chosen_rows")])


# ------------------------------------------------------------------ declared constraints

def check_constraints(df: DataFrame, table: str, not_null: list[str] = (), domains: dict | None = None,
                      ranges: dict | None = None) -> DataFrame:
    """Failed and checked rows per declared constraint of one table, in one
    aggregate pass: required columns, allowed-value lists and inclusive
    (low, high) bounds (None for an open side). A null passes domain and
    range checks, as a SQL CHECK does."""
    rules: dict[str, Column] = {}
    for c in not_null:
        rules[f"not_null:{c}"] = F.col(c).isNotNull()
    for c, allowed in (domains or {}).items():
        rules[f"domain:{c}"] = F.col(c).isin(*allowed)
    for c, (low, high) in (ranges or {}).items():
        cond = F.lit(True)
        if low is not None:
            cond = cond & (F.col(c) >= low)
        if high is not None:
            cond = cond & (F.col(c) <= high)
        rules[f"range:{c}"] = cond
    agg = df.agg(F.count(F.lit(1)).alias("checked_rows"),
                 *[D.count_true(~cond).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("failed_rows"))
                                  for i, name in enumerate(rules)]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("_s"), "checked_rows").select(
        "table_name", "_s.rule", "_s.failed_rows", "checked_rows")
