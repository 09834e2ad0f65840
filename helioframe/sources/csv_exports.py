"""CSV exports of older history: raw lines of many files, each with its own column names and order.

``files`` has one row per file with its ``column_map``, which names the header
field of each series column. ``lines`` holds the raw text; lines of a file
follow ``line_id`` and the first is the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.config import MEASURES
from helioframe.sources.readings import CLEAN_COLUMNS, parse_utc, time_status

# A field after its comma: in double quotes, where "" stands for a quote, or plain.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


class CsvSchemaError(ValueError):
    """Strict loading met a file that lacks a column or has values of a wrong type."""


def fields(line: Column) -> Column:
    """The fields of a CSV line, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    bare = lambda f: F.replace(F.substr(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(f.rlike(r'(?s)^".*"$'), bare(f)).otherwise(f))


def measure(text: Column) -> Column:
    """The finite number that a text states; null for any other text."""
    number = F.when(F.trim(text).rlike(_NUMBER), F.trim(text).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def is_measure(text: Column) -> Column:
    """Whether a text is blank, 'nan' in any case, or a finite number."""
    return F.lower(F.trim(text)).isin("", "nan") | measure(text).isNotNull()


def with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``files`` with ``header_id``, ``n_fields`` and ``columns``: name, source and place of each column, 0 if missing."""
    first = lines.groupBy("file_id").agg(F.min("line_id").alias("header_id"), F.min_by("line", "line_id").alias("_header"))
    j = files.join(first, "file_id", "left").withColumn("_names", F.coalesce(fields(F.col("_header")), F.array().cast("array<string>")))
    place = lambda m: F.struct(m["name"].alias("name"), m["source"].alias("source"), F.array_position("_names", m["source"]).alias("place"))
    return j.select("file_id", "site_id", "header_id", F.size("_names").alias("n_fields"), F.transform("column_map", place).alias("columns"))


def data_lines(headed: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines that are not blank, with their ``fields`` and what is known of their file.

    Splitting is the costly step, so the lines are dealt out first and stay where they
    are while the few files go to them: a table of few bytes would else be split by one task.
    The fields are generated as a row: later filters on them then read what was
    split and do not split the line again for each column.
    """
    parts = 4 * lines.sparkSession.sparkContext.defaultParallelism
    dealt = lines.filter(F.trim("line") != "").repartition(parts, "line_id")
    j = dealt.join(F.broadcast(headed), "file_id").filter(F.col("line_id") > F.col("header_id"))
    return j.select("*", F.inline(F.array(F.struct(fields(F.col("line")).alias("fields")))))


def check_csv_schema(files: DataFrame, lines: DataFrame, strict: bool = False) -> DataFrame:
    """Status of each mapped column of each file: 'ok', 'missing', or 'wrong_type' with the number of bad values.

    Lines whose field count differs from the header's are not counted. With
    ``strict``, the first file with a column that is not ok raises.
    """
    headed = with_headers(files, lines)
    whole = data_lines(headed, lines).filter(F.size("fields") == F.col("n_fields"))
    values = whole.select("file_id", "fields", F.inline("columns")).filter("place > 0")
    value = F.element_at("fields", F.col("place").cast("int"))
    right = F.when(F.col("name") == "period_end", time_status(F.trim(value)) == "ok").when(F.col("name") == "period", F.lit(True)).otherwise(is_measure(value))
    bad = values.groupBy("file_id", "name").agg(F.count_if(~right).alias("_bad"))
    j = headed.select("file_id", "site_id", F.inline("columns")).join(bad, ["file_id", "name"], "left")
    n_bad = F.when(F.col("place") > 0, F.coalesce("_bad", F.lit(0)))
    status = F.when(F.col("n_bad").isNull(), "missing").when(F.col("n_bad") > 0, "wrong_type").otherwise("ok")
    out = j.withColumn("n_bad", n_bad).select("file_id", "site_id", "name", "source", status.alias("status"), "n_bad")
    if strict:
        worst = out.filter("status <> 'ok'").orderBy("file_id", "name").first()
        if worst:
            raise CsvSchemaError(f"file {worst.file_id}: column {worst['name']} is {worst.status}")
    return out


def refused_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files that lack a mapped column, with the names of the ``missing`` ones."""
    missing = F.transform(F.filter("columns", lambda c: c["place"] == 0), lambda c: c["name"])
    return with_headers(files, lines).select("file_id", "site_id", missing.alias("missing")).filter(F.size("missing") > 0)


def parsed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Data lines of all files that lack no column: the series columns, and ``reason`` for lines that cannot be used."""
    headed = with_headers(files, lines).filter(~F.exists("columns", lambda c: c["place"] == 0))
    rows = data_lines(headed, lines)
    place = lambda name: F.element_at(F.filter("columns", lambda c: c["name"] == name), 1)["place"].cast("int")
    text = {c: F.trim(F.get("fields", place(c) - 1)) for c in CLEAN_COLUMNS if c != "site_id"}
    rows = rows.select("file_id", "site_id", "line_id", "line", (F.size("fields") == F.col("n_fields")).alias("_whole"), *[t.alias(c) for c, t in text.items()])
    status = time_status(F.col("period_end"))
    bad_value = F.lit(False)
    for m in MEASURES:
        bad_value = bad_value | ~is_measure(F.col(m))
    reason = F.when(~F.col("_whole"), "bad_shape").when(status == "naive", "naive_time").when(status == "bad", "bad_time").when(bad_value, "bad_value")
    return rows.select(
        "file_id", "line_id", "line", reason.alias("reason"), "site_id", parse_utc(F.col("period_end")).alias("period_end"),
        F.when(~F.lower("period").isin("", "nan"), F.col("period")).alias("period"), *[measure(F.col(m)).alias(m) for m in MEASURES],
    )


def extended_series(clean: DataFrame, parsed: DataFrame) -> DataFrame:
    """The clean series and the usable lines, one row per site and time; ``from_csv`` marks rows taken from a line.

    A row of the clean series wins over any line, and a later line over an earlier one.
    """
    known = clean.select(*CLEAN_COLUMNS, F.lit(False).alias("from_csv"), F.lit(None).cast("long").alias("line_id"))
    added = parsed.filter("reason is null").select(*CLEAN_COLUMNS, F.lit(True).alias("from_csv"), "line_id")
    rest = [c for c in CLEAN_COLUMNS if c not in ("site_id", "period_end")] + ["from_csv"]
    best = F.max_by(F.struct(*rest), F.struct(~F.col("from_csv"), "line_id"))
    return known.unionByName(added).groupBy("site_id", "period_end").agg(best.alias("_r")).select("site_id", "period_end", *[F.col(f"_r.{c}").alias(c) for c in rest])
