"""Tables that several branches of a job share are stored once, by column."""

from helioframe.plans.context import Tables


def test_a_branch_reads_only_its_columns_of_the_clean_series(spark, tmp_path):
    row = (1, "site_1/2026-01.csv", 1, "2026-01-01T00:15:00Z", "PT15M", *[1.0] * 9)
    names = "ghi double, dni double, dhi double, gti double, air_temp double, wind_speed_100m double, zenith double, azimuth double, cloud_opacity double"
    readings = spark.createDataFrame([row], f"site_id long, source_file string, line_no long, period_end string, period string, {names}")
    readings.write.parquet(f"{tmp_path}/readings.parquet")
    clean = Tables(spark, str(tmp_path)).clean
    assert clean.inputFiles() and clean.count() == 1
    plan = clean.select("ghi")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ghi:double>" in plan
