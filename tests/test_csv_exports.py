"""CSV exports with their own headers: schema check, quarantine and the extended series. All lines are made up."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helioframe.config import MEASURES
from helioframe.sources import csv_exports
from helioframe.sources.readings import CLEAN_COLUMNS

NAMES = ["period_end", "period", *MEASURES]
ZEROS = ",".join("0" for _ in MEASURES[1:])


def header(*names: str) -> str:
    return ",".join(names)


@pytest.fixture(scope="module")
def exports(spark):
    full = [(n, f"My {n}") for n in NAMES]
    files = spark.createDataFrame(
        [(1, 7, "a.csv", full), (2, 7, "b.csv", full), (3, 8, "none.csv", full)],
        "file_id long, site_id long, file_name string, column_map array<struct<name string, source string>>",
    )
    named = [f'"My {n}"' for n in NAMES]
    lines = [
        header(*named, "remark"),
        f'2024-01-01T00:15:00Z,PT15M, 5.5 ,{ZEROS},"one, ""two"""',
        f"2024-01-01T00:30:00+00:00,PT15M,NaN,{ZEROS},",
        "   ",
        f"2024-01-01 00:45:00,PT15M,1,{ZEROS},",
        f"soon,PT15M,err,{ZEROS},",
        f"2024-01-01T01:00:00Z,PT15M,n/a,{ZEROS},",
        f"2024-01-01T01:15:00Z,PT15M,1e999,{ZEROS},",
        "2024-01-01T01:30:00Z,PT15M",
        f"2024-01-01T00:15:00Z,PT15M,6,{ZEROS},later",
    ]
    rows = [(i, 1, t) for i, t in enumerate(lines)] + [(100, 2, header(*named[:-1])), (101, 2, "2024-01-01T00:15:00Z")]
    return files, spark.createDataFrame(rows, "line_id long, file_id long, line string")


def test_schema_check_counts_wrong_values_and_names_missing_columns(exports):
    got = {(r.file_id, r["name"]): (r.status, r.n_bad) for r in csv_exports.check_csv_schema(*exports).collect()}
    assert len(got) == 3 * len(NAMES)
    assert got[1, "period_end"] == ("wrong_type", 2)
    assert got[1, MEASURES[0]] == ("wrong_type", 3)
    assert got[1, "period"] == got[1, MEASURES[1]] == ("ok", 0)
    assert got[2, NAMES[-1]] == ("missing", None) and got[2, "period_end"] == ("ok", 0)
    assert {got[3, n] for n in NAMES} == {("missing", None)}
    with pytest.raises(csv_exports.CsvSchemaError, match="file 1"):
        csv_exports.check_csv_schema(*exports, strict=True)


def test_refused_files_and_reasons(exports):
    assert {r.file_id: r.missing for r in csv_exports.refused_files(*exports).collect()} == {2: [NAMES[-1]], 3: NAMES}
    got = {r.line_id: r.reason for r in csv_exports.parsed_lines(*exports).collect()}
    assert got == {1: None, 2: None, 4: "naive_time", 5: "bad_time", 6: "bad_value", 7: "bad_value", 8: "bad_shape", 9: None}


def test_clean_rows_win_and_later_lines_replace_earlier_ones(spark, exports):
    kinds = "site_id long, period_end timestamp, period string, " + ", ".join(f"{m} double" for m in MEASURES)
    at = lambda minute: datetime(2024, 1, 1, 0, minute)
    clean = spark.createDataFrame([(7, at(30), None, *[9.0] * len(MEASURES))], kinds)
    parsed = csv_exports.parsed_lines(*exports)
    once = csv_exports.extended_series(clean, parsed)
    minute = F.minute("period_end").alias("minute")
    got = {r.minute: (r[MEASURES[0]], r.from_csv) for r in once.select(minute, MEASURES[0], "from_csv").collect()}
    assert got == {15: (6.0, True), 30: (9.0, False)}
    again = csv_exports.extended_series(once.select(*CLEAN_COLUMNS), parsed)
    assert again.select(*CLEAN_COLUMNS).exceptAll(once.select(*CLEAN_COLUMNS)).count() == 0 and again.count() == 2
    assert csv_exports.extended_series(clean, parsed.limit(0)).drop("from_csv").collect() == clean.collect()


def test_lines_of_a_small_table_are_split_by_many_tasks(exports):
    files, lines = exports
    parsed = csv_exports.parsed_lines(files, lines.coalesce(1))
    assert parsed.rdd.getNumPartitions() > 1
