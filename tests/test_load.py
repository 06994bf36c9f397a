import os

import pytest

from talentlake.plans import load, quality
from talentlake.plans.load import load_warehouse


def test_a_bad_batch_stops_the_load(spark, small_dir, tmp_path):
    with pytest.raises(quality.BatchRejected, match="missing_employee_id"):
        load_warehouse(spark, small_dir, str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["bronze", "quality"]
    logged = spark.read.parquet(str(tmp_path / "quality/employee_batch_issues"))
    extracts = spark.read.parquet(os.path.join(small_dir, "hris_employees.parquet"))
    assert logged.where("rule = 'missing_employee_id'").count() == extracts.where("employee_id is null").select("record_id").distinct().count() > 0


def test_repeated_records_do_not_stop_a_load(spark, tmp_path):
    issues = spark.createDataFrame([("duplicate_record", 1, "E1"), ("duplicate_record", 2, None)], "rule string, record_id long, employee_id string")
    for _ in range(2):
        assert quality.log_issues(issues, str(tmp_path / "log")) == {"duplicate_record": 2}
    assert quality.log_issues(issues.limit(0), str(tmp_path / "log")) == {}
    assert spark.read.parquet(str(tmp_path / "log")).count() == 4


def test_the_snapshot_is_loaded_without_broadcasts_of_unmeasured_tables(spark, small_dir, tmp_path, monkeypatch):
    class Reached(Exception):
        pass

    def planned(snapshot, path):
        raise Reached(snapshot._jdf.queryExecution().executedPlan().toString())

    static, adaptive = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = spark.conf.get(static), spark.conf.get(adaptive)
    monkeypatch.setattr(load.snap, "write_snapshot", planned)
    with pytest.raises(Reached) as plan:
        load_warehouse(spark, small_dir, str(tmp_path), tolerated=quality.EMPLOYEE_RULES)
    assert "SortMergeJoin" in str(plan.value) and "BroadcastExchange" not in str(plan.value)
    assert (spark.conf.get(static), spark.conf.get(adaptive)) == before
