import pytest

from tavola import jobs


def test_full_run_writes_every_model_before_the_gate(spark, data_dir):
    with pytest.raises(jobs.QualityGateFailed) as failure:  # these tables hold faulty rows
        jobs.refresh_warehouse(spark, data_dir)
    jobs.close(spark)
    folder = failure.value.folder
    summary = spark.read.parquet(f"{folder}/quality/runs").collect()
    assert len(summary) == 1 and summary[0]["total_checks"] == 27 and summary[0]["overall_status"] == "FAILED"
    for layer, names in jobs.MODELS.items():
        for name in names:
            assert spark.read.parquet(f"{folder}/{layer}/{name}").columns, name
    sales = spark.read.parquet(f"{folder}/fact/fct_sales")
    assert sales.count() > 0 and all("date_key=" in file for file in sales.inputFiles())
    assert spark.table("rpt_daily_sales_summary").count() > 0
