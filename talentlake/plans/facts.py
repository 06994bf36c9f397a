"""Fact builders: job history, performance, recruitment, training, pay
changes, turnover and internal moves.

All per-employee ordering runs in windows partitioned by employee_id; an
employee's history is short, so these windows are cheap and spread evenly
over tasks. Lookups of "the latest record by a date" use interval equi-joins
(see ``talentlake.operators.intervals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import cleaning as C
from talentlake.functions import derived as D
from talentlake.operators.dedupe import latest_per_key, null_safe_equal
from talentlake.operators.intervals import holding_intervals, lookup_as_of

STATE_COLS = ["department_id", "position_id", "location_id", "manager_id", "pay_grade",
              "base_salary", "total_compensation"]

EVENT_ORDER = ("effective_date", "recorded_at", "event_id")


def employee_event_window() -> Window:
    return Window.partitionBy("employee_id").orderBy(*EVENT_ORDER)


def drop_redelivered(events: DataFrame) -> DataFrame:
    """Job events with redelivered copies removed, inside the per-employee
    partitioning that every later window uses.

    Copies of an event are identical rows, so they are adjacent under the
    employee's event order; dropping a row equal in event_id to its
    predecessor removes them without a separate shuffle on event_id (the
    following windows reuse this partitioning and sort order)."""
    w = employee_event_window()
    return (events.withColumn("_prev_id", F.lag("event_id").over(w))
            .filter(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("event_id")))
            .drop("_prev_id"))


def job_states(distinct_events: DataFrame) -> DataFrame:
    """Each event with its employee's hire and exit dates, the previous
    event's state (prev_*), and the interval [state_from, state_to] during
    which it is the employee's current state (empty when a later event on
    the same day supersedes it)."""
    w = employee_event_window()
    whole = Window.partitionBy("employee_id")
    df = distinct_events
    for c in STATE_COLS:
        df = df.withColumn(f"prev_{c}", F.lag(F.col(c)).over(w))
    nxt = F.lead(F.col("effective_date")).over(w)
    return (df
            .withColumn("event_seq", F.row_number().over(w))
            .withColumn("_next_eff", nxt)
            .withColumn("state_from", F.col("effective_date"))
            .withColumn("state_to", F.coalesce(F.date_sub(F.col("_next_eff"), 1),
                                               F.lit(D.OPEN_END).cast("date")))
            .withColumn("hire_date", F.min(F.when(F.col("event_type") == "hire",
                                                  F.col("effective_date"))).over(whole))
            .withColumn("exit_date", F.max(F.when(F.col("event_type") == "exit",
                                                  F.col("effective_date"))).over(whole))
            .drop("_next_eff"))


def state_intervals(states: DataFrame) -> DataFrame:
    """Job states as lookup records for :func:`lookup_as_of`."""
    return states.withColumn("_from", F.col("state_from")).withColumn("_to", F.col("state_to"))


# ---------------------------------------------------------------- performance

REVIEW_COLUMNS = ["review_id", "employee_id", "reviewer_id", "department_id", "review_type",
                  "review_date", "period_start", "period_end", "overall_rating",
                  "goals_achievement_score", "competency_score", "leadership_score", "goals_set",
                  "goals_met", "potential_rating", "promotion_readiness", "development_priority"]


def review_rule_violations() -> F.Column:
    """Array of the rules a review breaks; a rule that is null passes."""
    return F.array_compact(F.array(
        F.when((F.col("overall_rating") < 1) | (F.col("overall_rating") > 5),
               F.lit("overall_rating outside 1-5")),
        F.when(F.col("period_start") > F.col("period_end"),
               F.lit("period_start after period_end"))))


def latest_reviews(perf_reviews: DataFrame) -> DataFrame:
    """The latest submission of each review."""
    return latest_per_key(perf_reviews, ["review_id"],
                          [F.col("submitted_at").desc()])


def split_reviews(perf_reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined) latest review submissions; quarantined rows list
    the rules they break in ``failed_rules``."""
    flagged = latest_reviews(perf_reviews).withColumn("failed_rules", review_rule_violations())
    good = flagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    bad = flagged.filter(F.size("failed_rules") > 0)
    return good, bad


def build_performance_fact(perf_reviews: DataFrame, states: DataFrame) -> DataFrame:
    """Performance review fact with the department held on the review date."""
    good, _ = split_reviews(perf_reviews)
    with_dept = lookup_as_of(good, "employee_id", "review_date", state_intervals(states),
                             "employee_id", {"department_id": "department_id"})
    return with_dept.select(*REVIEW_COLUMNS)


def rated_review_intervals(perf_fact: DataFrame, strict: bool = False) -> DataFrame:
    """Reviews with a rating as as-of records (latest by review_date, review_id)."""
    rated = perf_fact.filter(F.col("overall_rating").isNotNull())
    return holding_intervals(rated, "employee_id", "review_date", [F.col("review_id")], strict)


# ---------------------------------------------------------------- recruitment

RECRUITMENT_COLUMNS = ["requisition_id", "status", "position_id", "department_id", "location_id",
                       "posted_date", "hire_date", "hired_employee_id", "source_channel",
                       "number_of_applicants", "number_of_interviews", "number_of_offers",
                       "offers_accepted", "time_to_fill_days", "cost_per_hire",
                       "recruiter_satisfaction", "hiring_manager_satisfaction"]


def latest_requisitions(requisitions: DataFrame) -> DataFrame:
    return latest_per_key(requisitions, ["requisition_id"], [F.col("updated_at").desc()])


def stage_count(stages: tuple[str, ...]) -> F.Column:
    return F.size(F.filter(F.col("applications"),
                           lambda a: a["furthest_stage"].isin(*stages))).cast("int")


def build_recruitment_fact(requisitions: DataFrame) -> DataFrame:
    """One row per requisition (latest version) with funnel counts."""
    req = latest_requisitions(requisitions)
    return (req
            .withColumn("number_of_applicants", F.size("applications").cast("int"))
            .withColumn("number_of_interviews", stage_count(("interviewed", "offered", "accepted")))
            .withColumn("number_of_offers", stage_count(("offered", "accepted")))
            .withColumn("offers_accepted", stage_count(("accepted",)))
            .withColumn("time_to_fill_days", F.datediff("hire_date", "posted_date").cast("int"))
            .withColumn("cost_per_hire", F.col("recruiting_cost"))
            .select(*RECRUITMENT_COLUMNS))


# ---------------------------------------------------------------- training

TRAINING_STATUSES = ("Completed", "In Progress", "Cancelled")

TRAINING_COLUMNS = ["enrolment_id", "employee_id", "program_id", "training_category", "skill",
                    "training_type", "provider", "is_mandatory", "training_date", "due_date",
                    "completion_date", "completion_status", "training_hours", "training_cost",
                    "assessment_score", "satisfaction_score", "skill_improvement"]


def split_enrolments(training: DataFrame) -> tuple[DataFrame, DataFrame]:
    distinct = training.dropDuplicates(["enrolment_id"])
    bad_cond = F.coalesce(F.col("training_hours") < 0, F.lit(False))
    bad = distinct.filter(bad_cond).withColumn("failed_rules", F.array(F.lit("negative training_hours")))
    return distinct.filter(~bad_cond), bad


def build_training_fact(training: DataFrame) -> DataFrame:
    good, _ = split_enrolments(training)
    return (good
            .withColumn("completion_status", C.canonical_choice(F.col("status"), TRAINING_STATUSES))
            .withColumn("assessment_score", F.col("score_after"))
            .withColumn("skill_improvement",
                        (F.col("score_after") - F.col("score_before")).cast("decimal(4,2)"))
            .withColumn("training_date", F.col("start_date"))
            .select(*TRAINING_COLUMNS))


# ---------------------------------------------------------------- pay changes

COMPENSATION_COLUMNS = ["event_id", "employee_id", "effective_date", "pay_grade", "change_reason",
                        "previous_base_salary", "new_base_salary", "salary_change_amount",
                        "salary_change_percent", "previous_total_comp", "new_total_comp",
                        "bonus_amount", "stock_options_granted"]


def build_compensation_history(states: DataFrame) -> DataFrame:
    """Previous and new pay for every promotion and pay change."""
    pay = states.filter(F.col("event_type").isin("promotion", "pay_change"))
    return (pay
            .withColumn("change_reason", F.col("reason"))
            .withColumn("previous_base_salary", F.col("prev_base_salary"))
            .withColumn("new_base_salary", F.col("base_salary"))
            .withColumn("previous_total_comp", F.col("prev_total_compensation"))
            .withColumn("new_total_comp", F.col("total_compensation"))
            .withColumn("salary_change_amount",
                        D.salary_change_amount(F.col("prev_base_salary"), F.col("base_salary")))
            .withColumn("salary_change_percent",
                        D.salary_change_percent(F.col("prev_base_salary"), F.col("base_salary")))
            .select(*COMPENSATION_COLUMNS))


# ---------------------------------------------------------------- turnover

TURNOVER_COLUMNS = ["employee_id", "termination_date", "last_working_date", "department_id",
                    "position_id", "location_id", "termination_type", "termination_reason",
                    "exit_interview_completed", "rehire_eligible", "tenure_at_termination_days",
                    "tenure_at_termination_years", "age_at_termination", "final_salary",
                    "performance_score_last", "regrettable_loss"]


def hris_termination_records(hris: DataFrame) -> DataFrame:
    """Per employee, the extract row with a termination date and the latest
    effective_date, then extracted_at, then record_id."""
    terms = hris.filter(F.col("employee_id").isNotNull() & F.col("termination_date").isNotNull())
    return latest_per_key(terms, ["employee_id"],
                          [F.col("effective_date").desc(), F.col("extracted_at").desc(),
                           F.col("record_id").desc()])


def build_turnover_fact(states: DataFrame, hris: DataFrame, employee_dim: DataFrame,
                        perf_fact: DataFrame) -> DataFrame:
    exits = states.filter(F.col("event_type") == "exit").select(
        "employee_id", F.col("effective_date").alias("termination_date"), "department_id",
        "position_id", "location_id", F.col("base_salary").alias("final_salary"), "hire_date")
    hr = hris_termination_records(hris).select(
        F.col("employee_id").alias("_hr_emp"), "termination_type", "termination_reason",
        "last_working_date", "exit_interview_completed", "rehire_eligible")
    births = employee_dim.filter("is_current").select(
        F.col("employee_id").alias("_b_emp"), F.col("date_of_birth").alias("_dob"))
    df = (exits.join(hr, F.col("employee_id") == F.col("_hr_emp"), "left").drop("_hr_emp")
          .join(births, F.col("employee_id") == F.col("_b_emp"), "left").drop("_b_emp"))
    df = lookup_as_of(df, "employee_id", "termination_date", rated_review_intervals(perf_fact),
                      "employee_id", {"overall_rating": "performance_score_last"})
    days = F.datediff("termination_date", "hire_date")
    return (df
            .withColumn("tenure_at_termination_days", days.cast("int"))
            .withColumn("tenure_at_termination_years", D.tenure_years(days))
            .withColumn("age_at_termination", D.whole_years_between(F.col("_dob"), F.col("termination_date")))
            .withColumn("regrettable_loss", F.col("performance_score_last") >= 4)
            .select(*TURNOVER_COLUMNS))


# ---------------------------------------------------------------- movements

MOVEMENT_COLUMNS = ["event_id", "employee_id", "effective_date", "movement_type", "movement_reason",
                    "previous_department_id", "new_department_id", "previous_position_id",
                    "new_position_id", "previous_location_id", "new_location_id",
                    "previous_manager_id", "new_manager_id", "previous_job_level",
                    "new_job_level", "level_change", "previous_salary", "new_salary",
                    "salary_change_percent", "time_in_previous_role_days", "is_high_potential"]


def _position_level(df: DataFrame, positions: DataFrame, pos_col: str, out: str) -> DataFrame:
    from talentlake.operators.asof import join_valid_version
    return join_valid_version(df, positions, pos_col, "position_id", "effective_date",
                              {"job_level": out}, how="left", prefix=f"_{out}")


def build_movement_fact(states: DataFrame, position_dim: DataFrame,
                        perf_fact: DataFrame) -> DataFrame:
    """Detect and type every internal move."""
    w = employee_event_window()
    preceding = w.rowsBetween(Window.unboundedPreceding, -1)
    pos_changed = (F.col("event_seq") == 1) | ~F.col("position_id").eqNullSafe(F.col("prev_position_id"))
    s = (states
         .withColumn("_pos_start", F.when(pos_changed, F.col("effective_date")))
         .withColumn("_role_start", F.max("_pos_start").over(preceding)))
    changed = ~null_safe_equal(
        [F.col(c) for c in ("department_id", "position_id", "location_id", "manager_id")],
        [F.col(f"prev_{c}") for c in ("department_id", "position_id", "location_id", "manager_id")])
    moves = s.filter((F.col("event_seq") > 1) & (F.col("event_type") != "exit") & changed)
    moves = _position_level(moves, position_dim, "prev_position_id", "previous_job_level")
    moves = _position_level(moves, position_dim, "position_id", "new_job_level")
    potentials = holding_intervals(perf_fact, "employee_id", "review_date",
                                   [F.col("review_id")], strict=True)
    moves = lookup_as_of(moves, "employee_id", "effective_date", potentials, "employee_id",
                         {"potential_rating": "_potential"})
    old_r, new_r = D.level_rank(F.col("previous_job_level")), D.level_rank(F.col("new_job_level"))
    mtype = (F.when(new_r > old_r, "Promotion")
             .when(new_r < old_r, "Demotion")
             .when(~F.col("department_id").eqNullSafe(F.col("prev_department_id")), "Department Transfer")
             .when(~F.col("position_id").eqNullSafe(F.col("prev_position_id")), "Lateral Transfer")
             .when(~F.col("location_id").eqNullSafe(F.col("prev_location_id")), "Location Transfer")
             .otherwise("Manager Change"))
    return (moves
            .withColumn("movement_type", mtype)
            .withColumn("movement_reason", F.col("reason"))
            .withColumn("previous_department_id", F.col("prev_department_id"))
            .withColumn("new_department_id", F.col("department_id"))
            .withColumn("previous_position_id", F.col("prev_position_id"))
            .withColumn("new_position_id", F.col("position_id"))
            .withColumn("previous_location_id", F.col("prev_location_id"))
            .withColumn("new_location_id", F.col("location_id"))
            .withColumn("previous_manager_id", F.col("prev_manager_id"))
            .withColumn("new_manager_id", F.col("manager_id"))
            .withColumn("level_change", D.level_change(F.col("previous_job_level"), F.col("new_job_level")))
            .withColumn("previous_salary", F.col("prev_base_salary"))
            .withColumn("new_salary", F.col("base_salary"))
            .withColumn("salary_change_percent",
                        D.salary_change_percent(F.col("prev_base_salary"), F.col("base_salary")))
            .withColumn("time_in_previous_role_days",
                        F.datediff("effective_date", "_role_start").cast("int"))
            .withColumn("is_high_potential", F.coalesce(F.col("_potential") == "High", F.lit(False)))
            .select(*MOVEMENT_COLUMNS))
