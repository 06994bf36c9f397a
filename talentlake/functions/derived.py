"""Generated columns of the star schema and the shared measure helpers.

Each generated column is cast to its declared decimal type when it is
computed, so later means average the stored (rounded) values. Every division
is guarded: ANSI mode raises on a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"

# Job levels from lowest to highest; the rank drives level_change.
JOB_LEVELS = ("Junior", "Senior", "Lead", "Manager", "Director", "VP", "C-Level")


def level_rank(col: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, name in enumerate(JOB_LEVELS, start=1):
        expr = F.when(col == name, F.lit(i)).otherwise(expr)
    return expr


def level_change(previous: Column, new: Column, signed: bool = False) -> Column:
    """1 for exactly one step up, 0 for the same level, else -1 (nulls and
    skip-level promotions too). With ``signed`` the result is the true
    direction instead: 1 up (any number of steps), 0 same, -1 down, null
    when a level is unknown."""
    old_r, new_r = level_rank(previous), level_rank(new)
    if signed:
        return F.signum(new_r - old_r).cast("int")
    return (F.when(new_r == old_r + 1, F.lit(1))
            .when(new_r == old_r, F.lit(0))
            .otherwise(F.lit(-1))).cast("int")


def salary_change_amount(previous: Column, new: Column) -> Column:
    return (new - previous).cast("decimal(12,2)")


def salary_change_percent(previous: Column, new: Column) -> Column:
    """(new / previous - 1) * 100, half up to 2 places; null unless previous > 0."""
    ratio = F.try_divide(new.cast("decimal(20,2)"), previous.cast("decimal(20,2)"))
    return F.when(previous > 0, F.round((ratio - 1) * 100, 2)).cast("decimal(6,2)")


def tenure_years(days: Column) -> Column:
    """Days / 365.25, half up to 2 places, as decimal(4,2)."""
    return F.round(days.cast("decimal(12,0)") / F.lit(365.25).cast("decimal(6,2)"), 2).cast("decimal(4,2)")


def date_key(d: Column) -> Column:
    """yyyymmdd integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def whole_years_between(birth: Column, on: Column) -> Column:
    """Whole years from birth to a date: (yyyymmdd difference) div 10000."""
    return F.floor((date_key(on) - date_key(birth)) / 10000).cast("int")


def percent_half_up(part: Column, whole: Column, type_: str = "decimal(5,2)") -> Column:
    """part * 100 / whole, half up to 2 places; null when whole is 0 or null."""
    num = part.cast("decimal(20,0)") * 100
    return F.when(whole != 0, F.round(num / whole.cast("decimal(20,0)"), 2)).cast(type_)


def percent_double(part: Column, whole: Column) -> Column:
    """part * 100 / whole as double; null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * 100, whole.cast("double"))


def mean(col: Column) -> Column:
    """Exact mean as double: sum over count of non-null values; null if none."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def count_true(cond: Column) -> Column:
    """Rows where the condition is exactly true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def average_policy_value(premium: Column, policies: Column) -> Column:
    """Premium per policy, half up 2 places; 0 unless policies > 0."""
    value = F.round(premium.cast("decimal(20,2)") / policies.cast("decimal(12,0)"), 2)
    return F.when(policies > 0, value).otherwise(F.lit(0)).cast("decimal(12,2)")


def achievement_rate(actual: Column, target: Column) -> Column:
    """actual * 100 / target, half up to 2 places; null unless target > 0."""
    value = F.round(actual.cast("decimal(20,2)") * 100 / target.cast("decimal(20,2)"), 2)
    return F.when(target > 0, value)


def total_revenue(commission: Column, bonus: Column) -> Column:
    """Commission plus bonus (sales are not revenue here); null counts as 0."""
    return (F.coalesce(commission, F.lit(0)) + F.coalesce(bonus, F.lit(0))).cast("decimal(25,2)")


def productivity_per_agent(sales: Column, agents: Column) -> Column:
    """Sales per active agent as double; 0 unless agents > 0."""
    return F.when(agents > 0, sales.cast("double") / agents.cast("double")).otherwise(F.lit(0.0))


def is_target_achieved(pairs) -> Column:
    """True when some positive target is met.

    Three-valued: when no target is met but one of them is missing, the
    result is null rather than false.
    """
    expr = None
    for actual, target in pairs:
        term = (target > 0) & (actual >= target)
        expr = term if expr is None else (expr | term)
    return expr


def performance_tier(rate: Column) -> Column:
    """Tier by sales achievement percent; null without a rate."""
    return (F.when(rate >= 120, "Excellent").when(rate >= 100, "Good")
            .when(rate >= 80, "Fair").when(rate.isNotNull(), "Below Target"))
