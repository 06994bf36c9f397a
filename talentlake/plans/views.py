"""The warehouse's current-state views over the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions.derived import OPEN_END
from talentlake.plans.warehouse import Warehouse


def _open(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_active") & (F.col("valid_to") == F.lit(OPEN_END).cast("date")))


def current_employees(wh: Warehouse) -> DataFrame:
    """Current versions of every employee, leavers included."""
    return wh.employee_dim.filter("is_current").select(
        "employee_key", "employee_id", "first_name", "last_name", "full_name", "email", "employment_status",
        "employment_type", "hire_date", "termination_date", "manager_id")


def current_departments(wh: Warehouse) -> DataFrame:
    return _open(wh.department_dim).select("department_key", "department_id", "department_name",
                                           "department_code", "division", "parent_department_id", "department_level")


def current_positions(wh: Warehouse) -> DataFrame:
    return _open(wh.position_dim).select("position_key", "position_id", "position_title", "job_family",
                                         "job_function", "is_management_role")


def current_channels(wh: Warehouse) -> DataFrame:
    return _open(wh.channel_dim).select("channel_key", "channel_id", "channel_name", "channel_type",
                                        "channel_category", "region", "territory", "manager_employee_id",
                                        "target_customer_segment")


def active_products(wh: Warehouse) -> DataFrame:
    return wh.product_dim.filter("is_active")
