"""Employee extracts land in as few files as their days allow."""

import datetime as dt

from pyspark.sql.types import StructType

from talentlake.sources import landing, schemas


def test_a_source_and_day_land_in_one_file(spark, tmp_path):
    schema = StructType.fromDDL(schemas.HRIS_EMPLOYEES)
    people = [{"record_id": i, "employee_id": f"E{i}", "source_system": "HRIS", "extracted_at": dt.datetime(2025, 1, 1 + i % 2, 12)} for i in range(40)]
    spark.createDataFrame([tuple(p.get(name) for name in schema.names) for p in people], schema).write.parquet(f"{tmp_path}/extracts")
    bronze = landing.land_hris_extracts(spark, f"{tmp_path}/extracts", f"{tmp_path}/bronze")
    assert len(landing.read_bronze_extracts(spark, bronze).inputFiles()) == 2
    assert landing.read_bronze_extracts(spark, bronze, ["2025-01-02"]).count() == 20
