"""Scoring requests as posted: JSON bodies in single or sequence form.

Single form: ``{"timestamp_utc": ..., "features": {name: number}}``.
Sequence form: ``{"timestamps_utc": [...], "features": [{...}, ...]}``.
Bodies are parsed with ``from_json`` on fixed schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helioframe.config import model_inputs
from helioframe.sources.readings import parse_utc

_TOP = "timestamp_utc string, timestamps_utc array<string>, features string"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``_keys`` (top-level keys, null unless an object), ``form``, ``origin``, ``fmap`` and ``fseq``."""
    keys = F.json_object_keys(F.col("body"))
    top = F.from_json(F.col("body"), _TOP)
    x = requests.select("*", keys.alias("_keys"), top.alias("_top"))
    has_one = F.array_contains("_keys", "timestamp_utc")
    has_seq = F.array_contains("_keys", "timestamps_utc")
    form = F.when(F.col("_keys").isNull(), None).when(has_one & has_seq, None).when(has_one, "single").when(has_seq, "sequence")
    x = x.select("*", has_one.alias("_has_one"), has_seq.alias("_has_seq"), form.alias("form"))
    fmap = F.when(F.col("form") == "single", F.from_json(F.col("_top.features"), "map<string,double>"))
    fseq = F.when(F.col("form") == "sequence", F.from_json(F.col("_top.features"), "array<map<string,double>>"))
    stamps = F.col("_top.timestamps_utc")
    origin = F.when(F.col("form") == "single", parse_utc(F.col("_top.timestamp_utc"))).when(
        F.col("form") == "sequence", parse_utc(F.element_at(stamps, -1))
    )
    return x.select("*", fmap.alias("fmap"), fseq.alias("fseq"), origin.alias("origin"))


def validate_requests(requests: DataFrame, min_length: int = 24, required: list[str] | None = None) -> DataFrame:
    """One row per request with its form, origin and reject reason (null when accepted)."""
    req = F.array(*[F.lit(c) for c in (required or model_inputs())])
    p = parse_requests(requests)
    stamps = F.col("_top.timestamps_utc")
    maps = F.when(F.col("form") == "single", F.array(F.col("fmap"))).when(F.col("form") == "sequence", F.col("fseq"))
    missing_of = lambda m: F.array_except(req, F.coalesce(F.map_keys(m), F.array().cast("array<string>")))
    any_missing = F.exists(F.coalesce(maps, F.array()), lambda m: F.size(missing_of(m)) > 0) | F.coalesce(F.size(maps) == 0, F.lit(False))
    n_stamps = F.coalesce(F.size(stamps), F.lit(-1))
    n_maps = F.coalesce(F.size(F.col("fseq")), F.lit(-1))
    last = F.when(F.col("form") == "single", F.col("fmap")).otherwise(F.element_at(F.col("fseq"), -1))
    reason = (
        F.when(F.col("_keys").isNull(), "invalid_json")
        .when(F.col("_has_one") & F.col("_has_seq"), "both_forms")
        .when(~F.col("_has_one") & ~F.col("_has_seq"), "no_form")
        .when((F.col("form") == "sequence") & (n_stamps != n_maps), "length_mismatch")
        .when((F.col("form") == "sequence") & (n_stamps < min_length), "sequence_too_short")
        .when(F.col("fmap").isNull() & (F.col("form") == "single"), "missing_features")
        .when(any_missing, "missing_features")
    )
    missing = F.when(F.col("form").isNotNull(), F.array_sort(missing_of(last)))
    return p.select(
        "request_id", "site_id", "form", "origin",
        reason.isNull().alias("accepted"), reason.alias("reason"), missing.alias("missing"),
        "received_at", "fmap", "fseq",
    )


def single_probes(requests: DataFrame) -> DataFrame:
    """Distinct (site_id, t) of single-form bodies whose timestamp parses."""
    p = parse_requests(requests).filter((F.col("form") == "single") & F.col("origin").isNotNull())
    return p.select("site_id", F.col("origin").alias("t")).distinct()
