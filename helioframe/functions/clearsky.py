"""Clear-sky irradiance from time and place.

Sun position follows Spencer (1971); relative air mass Kasten and Young
(1989), scaled to site pressure; clear-sky global, direct and diffuse
irradiance Ineichen and Perez (2002) with a Linke turbidity per site.  All
terms are plain column arithmetic, so the whole model stays inside Spark's
generated code.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioframe.functions.timecols import utc_day_of_year, utc_hours


def sun_terms(ts: Column, latitude: Column, longitude: Column) -> dict[str, Column]:
    """Declination, extraterrestrial irradiance and cosine of the zenith at ``ts``."""
    doy = utc_day_of_year(ts)
    b = (doy - 1) * (2 * math.pi / 365.0)
    decl = (
        0.006918
        - 0.399912 * F.cos(b)
        + 0.070257 * F.sin(b)
        - 0.006758 * F.cos(2 * b)
        + 0.000907 * F.sin(2 * b)
        - 0.002697 * F.cos(3 * b)
        + 0.00148 * F.sin(3 * b)
    )
    eot = 229.18 * (
        0.000075 + 0.001868 * F.cos(b) - 0.032077 * F.sin(b) - 0.014615 * F.cos(2 * b) - 0.040849 * F.sin(2 * b)
    )
    i0 = 1366.1 * (1.00011 + 0.034221 * F.cos(b) + 0.00128 * F.sin(b) + 0.000719 * F.cos(2 * b) + 0.000077 * F.sin(2 * b))
    hour_angle = F.radians(15.0 * (utc_hours(ts) - 12.0) + longitude + eot / 4.0)
    lat = F.radians(latitude)
    cz = F.sin(lat) * F.sin(decl) + F.cos(lat) * F.cos(decl) * F.cos(hour_angle)
    return {"cz": cz, "i0": i0}


def with_clear_sky(df: DataFrame, ts: Column, prefix: str = "") -> DataFrame:
    """Add ``cz, cs_ghi, cs_dni, cs_dhi`` at ``ts``, their names after ``prefix``; the three irradiances are 0 when cz <= 0.

    ``df`` has the site's ``latitude, longitude, altitude_m`` and turbidity ``_tl``.
    Terms that several formulas need become columns first, because Spark
    computes a term anew in every branch of a condition that it stands in.
    """
    altitude, turbidity = F.col("altitude_m"), F.col("_tl")
    t = sun_terms(ts, F.col("latitude"), F.col("longitude"))
    x = df.select("*", t["cz"].alias("_cz"), t["i0"].alias("_i0"), F.exp(-altitude / 8000.0).alias("_f1"))
    cz, i0, f1, up, zero = F.col("_cz"), F.col("_i0"), F.col("_f1"), F.col("_cz") > 0, F.lit(0.0)
    zen = F.degrees(F.acos(F.least(F.greatest(cz, F.lit(-1.0)), F.lit(1.0))))
    am = F.pow(1 - 2.25577e-5 * altitude, 5.25588) / (cz + 0.50572 * F.pow(96.07995 - zen, -1.6364))
    x = x.select("*", F.when(up, am).alias("_am"))
    am, f2 = F.col("_am"), F.exp(-altitude / 1250.0)
    ghi = (5.09e-5 * altitude + 0.868) * i0 * cz * F.exp(-(3.92e-5 * altitude + 0.0387) * am * (f1 + f2 * (turbidity - 1)))
    x = x.select("*", F.when(up, ghi).otherwise(zero).alias("_ghi"))
    ghi = F.col("_ghi")
    dni_beam = (0.664 + 0.163 / f1) * i0 * F.exp(-0.09 * am * (turbidity - 1))
    dni_cap = ghi * (1 - (0.1 - 0.2 * F.exp(-turbidity)) / (0.1 + 0.882 / f1)) / cz
    x = x.select("*", F.when(up, F.least(dni_beam, dni_cap)).otherwise(zero).alias("_dni"))
    dni = F.col("_dni")
    dhi = F.when(up, ghi - dni * cz).otherwise(zero)
    return x.select(*df.columns, *[v.alias(f"{prefix}{name}") for name, v in {"cz": cz, "cs_ghi": ghi, "cs_dni": dni, "cs_dhi": dhi}.items()])
