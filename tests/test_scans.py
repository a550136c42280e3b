"""Scans of landed reports come in parts that fit a task's memory, and shuffles carry no more than they need."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from adlens import schemas as S
from adlens.reports.core import _open
from adlens.reports.rows import normalize_ad_rows


def test_a_task_reads_few_report_files(spark, tmp_path):
    """Spark counts a small file as 4 MB, so that 40 of them stand for a landing of 160 MB."""
    row = {f.name: None for f in S.AD_REPORTS.fields} | {"fetch_id": 1}
    spark.createDataFrame([row] * 40, S.AD_REPORTS).write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/ad_reports.parquet")
    for name in S.LANDED.keys() - {"ad_reports"}:
        spark.createDataFrame([], S.LANDED[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = _open(spark, str(tmp_path)).ad_reports
    tasks = Counter(r["task"] for r in rows.select(F.spark_partition_id().alias("task")).collect())
    assert sum(tasks.values()) == 40 and max(tasks.values()) <= 4


def test_copies_are_dropped_before_ratios_are_taken(spark, odd):
    with_all_columns = "spark.sql.debug.maxToStringFields"
    spark.conf.set(with_all_columns, "1000")
    try:
        plan = normalize_ad_rows(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset(with_all_columns)
    shuffled, = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert "purchase_value" in shuffled
    assert not any(name in shuffled for name in ("cvr", "roas", "hold_rate", "creator_1", "video_watched_actions#"))
