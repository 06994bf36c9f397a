"""Cleaning rules on made-up values, including junk."""

import datetime as dt

from pyspark.sql import functions as F

from talentlake.functions import cleaning as C
from talentlake.functions import derived as Dv


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


def test_email_and_phone(spark):
    assert one(spark, C.normalize_email, "  John.Doe@Example.COM ") == "john.doe@example.com"
    assert one(spark, C.normalize_email, "\ta@b.c") == "\ta@b.c"
    assert one(spark, C.normalize_phone, "+84 (90) 123-4567") == "84901234567"
    assert one(spark, C.normalize_phone, "n/a") == ""
    assert one(spark, C.normalize_phone, None) is None


def test_gender_and_birth_dates(spark):
    assert one(spark, C.normalize_gender, " f ") == "Female"
    assert one(spark, C.normalize_gender, "MALE") == "Male"
    assert one(spark, C.normalize_gender, "x") is None
    assert one(spark, C.parse_date, "1990-02-03") == dt.date(1990, 2, 3)
    assert one(spark, C.parse_date, "03/02/1990") == dt.date(1990, 2, 3)
    assert one(spark, C.parse_date, "1990/02/03") == dt.date(1990, 2, 3)
    assert one(spark, C.parse_date, "3 Feb 1990") == dt.date(1990, 2, 3)
    assert one(spark, C.parse_date, "unknown") is None


def test_address_standardisation(spark):
    assert one(spark, C.standardize_address, "  12  LE LOI st.  w. 5 ") == "12 Le Loi Street Ward 5"
    assert one(spark, C.standardize_address, None) is None


def test_required_skills_parsing(spark):
    assert one(spark, C.parse_string_array, '["SQL", "Python"]') == ["SQL", "Python"]
    assert one(spark, C.parse_string_array, "[]") == []
    assert one(spark, C.parse_string_array, "SQL; Python") is None


def test_derived_measures(spark):
    df = spark.createDataFrame([(100, 120), (0, 50), (None, 5)], "prev int, new int")
    out = df.select(Dv.salary_change_percent(F.col("prev"), F.col("new")).alias("p")).collect()
    assert [r.p for r in out][0] == 20 and out[1].p is None and out[2].p is None
    df = spark.createDataFrame([(100.0, 90.0, None, 10.0)], "a1 double, t1 double, a2 double, t2 double")
    flag = df.select(Dv.is_target_achieved([(F.col("a1"), F.col("t1")), (F.col("a2"), F.col("t2"))]).alias("f"))
    assert flag.first().f is True
    df = spark.createDataFrame([(80.0, 90.0, 1.0, None)], "a1 double, t1 double, a2 double, t2 double")
    flag = df.select(Dv.is_target_achieved([(F.col("a1"), F.col("t1")), (F.col("a2"), F.col("t2"))]).alias("f"))
    assert flag.first().f is None


def test_level_change_as_stored_and_signed(spark):
    df = spark.createDataFrame([("Junior", "Senior"), ("Junior", "Lead"), ("Lead", "Junior"), (None, "Lead")],
                               "a string, b string")
    stored = [r.c for r in df.select(Dv.level_change(F.col("a"), F.col("b")).alias("c")).collect()]
    signed = [r.c for r in df.select(Dv.level_change(F.col("a"), F.col("b"), signed=True).alias("c")).collect()]
    assert stored == [1, -1, -1, -1]
    assert signed == [1, 1, -1, None]


def test_only_arrays_of_strings_are_parsed(spark):
    texts = ['["a", "b"]', '["a",\n"b"]', "[]", "[1,2]", '[{"a":1}]', '"a"', "[a", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", C.parse_string_array(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [["a", "b"], ["a", "b"], [], None, None, None, None, None]
