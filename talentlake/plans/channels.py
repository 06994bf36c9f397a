"""Sales-channel fact: actuals at five period grains against targets.

Distinct sales are summed per channel, product and day first (partial
aggregation combines a channel holding a large share of sales map-side,
so it is never sent whole to one reducer); the small daily table is then
fanned out to the five period starts and to both the (channel, product)
row and the whole-channel row, and summed again. Targets come from the latest restatement of each channel period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import derived as D
from talentlake.functions.calendar import period_start
from talentlake.operators.dedupe import latest_per_key

GRAINS = ("DAILY", "WEEKLY", "MONTHLY", "QUARTERLY", "YEARLY")

REPORTED_COLS = {
    "bonus_earned": "decimal(12,2)", "number_of_active_agents": "int", "prospects": "int",
    "website_visits": "int", "conversion_rate": "decimal(5,2)",
    "digital_conversion_rate": "decimal(5,2)", "customer_acquisition_cost": "decimal(10,2)",
    "customer_satisfaction_score": "decimal(4,2)", "market_sales_amount": "decimal(18,2)",
}

ACHIEVEMENT_COLUMNS = [
    "aggregation_level", "period_start", "channel_id", "product_id", "total_sales_amount",
    "total_premium_amount", "commission_earned", "number_of_policies_sold",
    "number_of_new_customers", "number_of_renewals", "average_policy_value", "sales_target",
    "premium_target", "policy_count_target", "sales_achievement_rate", "premium_achievement_rate",
    "policy_achievement_rate", "is_target_achieved", "performance_tier", "bonus_earned", "total_revenue",
    *[c for c in REPORTED_COLS if c != "bonus_earned"],
]

RATE_COLS = ("sales_achievement_rate", "premium_achievement_rate", "policy_achievement_rate")


def latest_channel_periods(channel_periods: DataFrame) -> DataFrame:
    """Latest restatement per period, level, channel and product."""
    cp = channel_periods.withColumn("aggregation_level", F.upper(F.col("aggregation_level")))
    return latest_per_key(cp, ["aggregation_level", "period_start", "channel_id", "product_id"],
                          [F.col("reported_at").desc()])


def daily_sales(distinct_sales: DataFrame) -> DataFrame:
    """Additive sums per channel, product and sale day. Partial aggregation
    combines a hot channel's rows map-side, so the shuffle carries at most
    one row per task and key."""
    return distinct_sales.groupBy("channel_id", "product_id", "sale_date").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("premium_amount").alias("premium_amount"),
        F.sum("commission_amount").alias("commission_amount"), F.sum("policies").alias("policies"),
        D.count_true(F.col("is_new_customer")).alias("new_customers"),
        D.count_true(F.col("is_renewal")).alias("renewals"))


def sales_actuals(distinct_sales: DataFrame, grains: tuple[str, ...] = GRAINS,
                  scopes: tuple[bool, ...] = (True, False)) -> DataFrame:
    """Sums of sales per grain, period start, channel and product (and per
    channel over all products, with a null product_id).

    Sales are summed per day first; the daily table is then fanned out to
    the five period starts and both scopes and summed again, so the
    fan-out multiplies the small daily table, never the sales. All
    measures are additive, so the roll-up is exact."""
    daily = daily_sales(distinct_sales)
    periods = F.array(*[F.struct(F.lit(g).alias("g"), period_start(F.col("sale_date"), g).alias("p"))
                        for g in grains])
    fanned = (daily
              .withColumn("_period", F.explode(periods))
              .withColumn("_product", F.explode(F.array(*[F.lit(b) for b in scopes])))
              .select(F.col("_period.g").alias("aggregation_level"),
                      F.col("_period.p").alias("period_start"), "channel_id",
                      F.when(F.col("_product"), F.col("product_id")).alias("product_id"),
                      "sales_amount", "premium_amount", "commission_amount", "policies", "new_customers",
                      "renewals"))
    return fanned.groupBy("aggregation_level", "period_start", "channel_id", "product_id").agg(
        F.sum("sales_amount").alias("total_sales_amount"),
        F.sum("premium_amount").alias("total_premium_amount"),
        F.sum("commission_amount").alias("commission_earned"),
        F.sum("policies").alias("number_of_policies_sold"),
        F.sum("new_customers").alias("number_of_new_customers"),
        F.sum("renewals").alias("number_of_renewals"))


def achievement_rows(distinct_sales: DataFrame, channel_periods: DataFrame, grains: tuple[str, ...] = GRAINS,
                     scopes: tuple[bool, ...] = (True, False)) -> DataFrame:
    """Actuals joined to targets with all derived columns; rates kept wide
    (decimal(20,2)) so that overflow can be detected before the cast."""
    actual = sales_actuals(distinct_sales, grains, scopes)
    cp = latest_channel_periods(channel_periods).select(
        F.col("aggregation_level").alias("_lvl"), F.col("period_start").alias("_ps"),
        F.col("channel_id").alias("_ch"), F.col("product_id").alias("_pr"),
        "sales_target", "premium_target", "policy_count_target",
        *[F.col(c).cast(t).alias(c) for c, t in REPORTED_COLS.items()])
    cond = ((F.col("aggregation_level") == F.col("_lvl")) & (F.col("period_start") == F.col("_ps"))
            & (F.col("channel_id") == F.col("_ch")) & F.col("product_id").eqNullSafe(F.col("_pr")))
    df = actual.join(cp, cond, "left").drop("_lvl", "_ps", "_ch", "_pr")
    return (df
            .withColumn("total_revenue", D.total_revenue(F.col("commission_earned"), F.col("bonus_earned")))
            .withColumn("average_policy_value",
                        D.average_policy_value(F.col("total_premium_amount"), F.col("number_of_policies_sold")))
            .withColumn("sales_achievement_rate",
                        D.achievement_rate(F.col("total_sales_amount"), F.col("sales_target")))
            .withColumn("premium_achievement_rate",
                        D.achievement_rate(F.col("total_premium_amount"), F.col("premium_target")))
            .withColumn("policy_achievement_rate",
                        D.achievement_rate(F.col("number_of_policies_sold"), F.col("policy_count_target")))
            .withColumn("is_target_achieved", D.is_target_achieved([
                (F.col("total_sales_amount"), F.col("sales_target")),
                (F.col("total_premium_amount"), F.col("premium_target")),
                (F.col("number_of_policies_sold"), F.col("policy_count_target"))]))
            .withColumn("performance_tier", D.performance_tier(F.col("sales_achievement_rate"))))


# Stored types of the summed measures: wide enough for the yearly sums of the
# largest channel at any volume, so that no row is lost to an overflow.
SUM_TYPES = {"total_sales_amount": "decimal(25,2)", "total_premium_amount": "decimal(25,2)", "commission_earned": "decimal(25,2)",
             "number_of_policies_sold": "bigint", "number_of_new_customers": "bigint", "number_of_renewals": "bigint",
             "total_revenue": "decimal(25,2)"}


def _overflows() -> F.Column:
    cond = F.lit(False)
    for c in RATE_COLS:
        cond = cond | F.coalesce(F.abs(F.col(c)) >= 10000, F.lit(False))
    return cond


def split_channel_achievement(distinct_sales: DataFrame, channel_periods: DataFrame,
                              grains: tuple[str, ...] = GRAINS, scopes: tuple[bool, ...] = (True, False)):
    """(fact, quarantined): rows whose achievement rate overflows
    decimal(6,2) are quarantined, and no others."""
    rows = achievement_rows(distinct_sales, channel_periods, grains, scopes)
    bad = rows.filter(_overflows())
    good = rows.filter(~_overflows())
    for c in RATE_COLS:
        good = good.withColumn(c, F.col(c).cast("decimal(6,2)"))
    for c, dtype in SUM_TYPES.items():
        good = good.withColumn(c, F.col(c).cast(dtype))
    return good.select(*ACHIEVEMENT_COLUMNS), bad


def build_channel_achievement(distinct_sales: DataFrame, channel_periods: DataFrame,
                              grains: tuple[str, ...] = GRAINS, scopes: tuple[bool, ...] = (True, False)) -> DataFrame:
    """The fact; ``grains`` and ``scopes`` (True: per product, False: whole
    channel) restrict it to the rows a report reads, so nothing else is
    computed."""
    return split_channel_achievement(distinct_sales, channel_periods, grains, scopes)[0]


def write_channel_achievement(fact: DataFrame, path: str) -> str:
    """Write the fact partitioned by year of period start."""
    (fact.withColumn("year", F.year("period_start")).write.mode("overwrite")
     .partitionBy("year").parquet(path))
    return path
