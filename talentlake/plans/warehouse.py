"""A lazily built warehouse over one folder of raw feeds.

Each property is a DataFrame plan, built on first use and shared by every
report that needs it, so a query composes dimensions and facts without
re-deriving them by hand. Nothing is materialised unless a caller writes
or caches it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from talentlake.plans import dimensions as dims
from talentlake.plans import facts
from talentlake.plans import snapshot as snap
from talentlake.sources.feeds import Feeds


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.feeds = Feeds(spark, root)

    # dimensions
    @cached_property
    def employee_dim(self) -> DataFrame:
        return dims.build_employee_dimension(self.feeds.hris_employees)

    @cached_property
    def employee_versions(self) -> DataFrame:
        """Employee versions without surrogate keys: what date look-ups
        need, without the key assignment's extra stages."""
        return dims.employee_versions(self.feeds.hris_employees)

    @cached_property
    def department_dim(self) -> DataFrame:
        return dims.build_department_dimension(self.feeds.org_units)

    @cached_property
    def position_dim(self) -> DataFrame:
        return dims.build_position_dimension(self.feeds.job_positions)

    @cached_property
    def location_dim(self) -> DataFrame:
        return dims.build_location_dimension(self.feeds.work_sites)

    @cached_property
    def channel_dim(self) -> DataFrame:
        return dims.build_channel_dimension(self.feeds.sales_channels)

    @cached_property
    def product_dim(self) -> DataFrame:
        return dims.build_product_dimension(self.feeds.distinct_sales)

    # facts
    @cached_property
    def job_states(self) -> DataFrame:
        return facts.job_states(facts.drop_redelivered(self.feeds.job_events))

    @cached_property
    def performance_fact(self) -> DataFrame:
        return facts.build_performance_fact(self.feeds.perf_reviews, self.job_states)

    @cached_property
    def rating_records(self) -> DataFrame:
        return facts.rated_review_intervals(self.performance_fact)

    @cached_property
    def employee_snapshot(self) -> DataFrame:
        return snap.build_employee_snapshot(self.job_states, self.employee_versions, self.rating_records)

    @cached_property
    def lean_snapshot(self) -> DataFrame:
        """The snapshot without age_years and performance_score (both null),
        for reports that use neither: it needs only the job events."""
        return snap.build_employee_snapshot(self.job_states, None, None)

    def snapshot_between(self, start: str, end: str, full: bool = True) -> DataFrame:
        """The snapshot restricted to month ends in [start, end]; only those
        dates are expanded, so a single-date report never builds the whole
        history. ``full=False`` gives the lean form."""
        return snap.build_employee_snapshot(self.job_states, self.employee_versions if full else None,
                                            self.rating_records if full else None,
                                            max(start, snap.SNAPSHOT_START), min(end, snap.SNAPSHOT_END))

    @cached_property
    def recruitment_fact(self) -> DataFrame:
        return facts.build_recruitment_fact(self.feeds.requisitions)

    @cached_property
    def training_fact(self) -> DataFrame:
        return facts.build_training_fact(self.feeds.training_enrolments)

    @cached_property
    def compensation_history(self) -> DataFrame:
        return facts.build_compensation_history(self.job_states)

    @cached_property
    def turnover_fact(self) -> DataFrame:
        return facts.build_turnover_fact(self.job_states, self.feeds.hris_employees,
                                         self.employee_versions, self.performance_fact)

    @cached_property
    def movement_fact(self) -> DataFrame:
        return facts.build_movement_fact(self.job_states, self.position_dim, self.performance_fact)

    def channel_rows(self, grain: str, by_product: bool) -> DataFrame:
        """Channel achievement rows of one grain and scope only."""
        from talentlake.plans import channels
        return channels.build_channel_achievement(self.feeds.distinct_sales, self.feeds.channel_periods,
                                                  (grain,), (by_product,))

    @cached_property
    def channel_achievement(self) -> DataFrame:
        from talentlake.plans import channels
        return channels.build_channel_achievement(self.feeds.distinct_sales,
                                                  self.feeds.channel_periods)
