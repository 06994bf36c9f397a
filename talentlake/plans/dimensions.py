"""Dimension builders: type-2 employee, department, position and channel
dimensions, and the overwritten location and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.functions import cleaning as C
from talentlake.operators.dedupe import latest_per_key
from talentlake.operators.history import versions_from_changes
from talentlake.operators.keys import assign_dense_keys

EMPLOYEE_ATTRS = [
    "first_name", "last_name", "full_name", "email", "phone", "date_of_birth", "gender",
    "ethnicity", "marital_status", "hire_date", "termination_date", "employment_status",
    "employment_type", "employee_level", "job_grade", "is_manager", "manager_id",
]

DEPARTMENT_ATTRS = [
    "department_name", "department_code", "division", "business_unit", "cost_center",
    "parent_department_id", "department_level", "head_employee_id", "is_active",
]

POSITION_ATTRS = [
    "position_code", "position_title", "job_family", "job_function", "job_level", "job_grade",
    "reports_to_position_id", "is_management_role", "min_salary", "max_salary",
    "required_skills", "is_active",
]

CHANNEL_ATTRS = [
    "channel_name", "channel_code", "channel_type", "channel_category", "parent_channel_id",
    "channel_level", "region", "territory", "manager_employee_id", "commission_structure",
    "target_customer_segment", "is_active", "launch_date", "closure_date",
]

LOCATION_COLS = [
    "location_name", "address", "city", "state_province", "country", "region", "timezone",
    "office_type", "capacity", "is_active",
]

HISTORY_COLS = ["valid_from", "valid_to", "is_current"]


def split_employee_extracts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantined): rows without employee_id or hire_date are
    quarantined with the reason; exact repeats are dropped."""
    distinct = raw.dropDuplicates(["record_id"])
    bad_cond = F.col("employee_id").isNull() | F.col("hire_date").isNull()
    reasons = F.array_compact(F.array(
        F.when(F.col("employee_id").isNull(), F.lit("missing employee_id")),
        F.when(F.col("hire_date").isNull(), F.lit("missing hire_date"))))
    quarantined = distinct.filter(bad_cond).withColumn("failed_rules", reasons)
    return distinct.filter(~bad_cond), quarantined


def clean_employee_attributes(df: DataFrame) -> DataFrame:
    """Cleaned attribute values of employee extracts."""
    first = C.strip_ws(F.col("first_name"))
    last = C.strip_ws(F.col("last_name"))
    return (df.withColumn("first_name", first)
            .withColumn("last_name", last)
            .withColumn("full_name", C.full_name(F.col("first_name"), F.col("last_name")))
            .withColumn("email", C.normalize_email(F.col("email")))
            .withColumn("phone", C.normalize_phone(F.col("phone")))
            .withColumn("gender", C.normalize_gender(F.col("gender")))
            .withColumn("date_of_birth", C.parse_date(F.col("date_of_birth"))))


def employee_versions(raw: DataFrame) -> DataFrame:
    """Type-2 employee versions without surrogate keys."""
    usable, _ = split_employee_extracts(raw)
    latest = latest_per_key(usable, ["employee_id", "effective_date"],
                            [F.col("extracted_at").desc(), F.col("record_id").desc()])
    cleaned = clean_employee_attributes(latest)
    versions = versions_from_changes(cleaned, ["employee_id"], "effective_date", EMPLOYEE_ATTRS)
    return versions.select("employee_id", *EMPLOYEE_ATTRS, *HISTORY_COLS)


EMPLOYEE_COLUMNS = ["employee_key", "employee_id", *EMPLOYEE_ATTRS, *HISTORY_COLS]


def build_employee_dimension(raw: DataFrame) -> DataFrame:
    """Type-2 employee dimension from the HRIS extract history."""
    versions = employee_versions(raw)
    return assign_dense_keys(versions, "employee_key", ["employee_id", "valid_from"]).select(
        *EMPLOYEE_COLUMNS)


def build_department_dimension(org_units: DataFrame) -> DataFrame:
    """Type-2 department dimension; versions ordered by effective date."""
    latest = latest_per_key(org_units, ["department_id", "effective_date"],
                            [F.col("recorded_at").desc()])
    v = versions_from_changes(latest, ["department_id"], "effective_date", DEPARTMENT_ATTRS)
    v = assign_dense_keys(v, "department_key", ["department_id", "valid_from"])
    return v.select("department_key", "department_id", *DEPARTMENT_ATTRS, *HISTORY_COLS)


def build_position_dimension(job_positions: DataFrame) -> DataFrame:
    """Type-2 position dimension with required_skills parsed from JSON text."""
    src = (job_positions.dropDuplicates(["position_id", "effective_date"])
           .withColumn("required_skills", C.parse_string_array(F.col("required_skills"))))
    v = versions_from_changes(src, ["position_id"], "effective_date", POSITION_ATTRS)
    v = assign_dense_keys(v, "position_key", ["position_id", "valid_from"])
    return v.select("position_key", "position_id", *POSITION_ATTRS, *HISTORY_COLS)


def build_channel_dimension(sales_channels: DataFrame) -> DataFrame:
    """Type-2 sales channel dimension."""
    src = sales_channels.dropDuplicates(["channel_id", "effective_date"])
    v = versions_from_changes(src, ["channel_id"], "effective_date", CHANNEL_ATTRS)
    v = assign_dense_keys(v, "channel_key", ["channel_id", "valid_from"])
    return v.select("channel_key", "channel_id", *CHANNEL_ATTRS, *HISTORY_COLS)


def build_location_dimension(work_sites: DataFrame) -> DataFrame:
    """Type-1 location dimension: latest row per site, standardised address."""
    latest = latest_per_key(work_sites, ["location_id"], [F.col("updated_at").desc()])
    latest = latest.withColumn("address", C.standardize_address(F.col("address")))
    keyed = assign_dense_keys(latest, "location_key", ["location_id"])
    return keyed.select("location_key", "location_id", *LOCATION_COLS)


def build_product_dimension(distinct_sales: DataFrame) -> DataFrame:
    """Type-1 product dimension from attributes carried on sales.

    Each attribute takes its value on the latest-booked sale where it is not
    null. ``max_by`` over a (booked_at, sale_id) struct keeps this a partial
    hash aggregate, so a product with a huge share of sales is combined
    map-side rather than gathered into one task.
    """
    order = F.struct("booked_at", "sale_id")

    def latest(col: str):
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order)).alias(col)

    products = distinct_sales.groupBy("product_id").agg(
        latest("product_name"), latest("product_category"), latest("product_line"))
    products = products.withColumn("is_active", F.lit(True))
    keyed = assign_dense_keys(products, "product_key", ["product_id"])
    return keyed.select("product_key", "product_id", "product_name", "product_category",
                        "product_line", "is_active")


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current"))
