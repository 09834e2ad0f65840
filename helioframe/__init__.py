"""helioframe: short-horizon irradiance forecasting jobs for fleets of solar sites, on Spark.

Every job is a DataFrame -> DataFrame function keyed by ``site_id``.  The
``plans`` package wires the jobs to the stored tables (one Parquet table per
name under a root folder); ``operators`` holds the reusable transformations,
``functions`` the column expressions, ``sources`` the table readers and
parsers, and ``streaming`` the Structured Streaming forms.
"""

__version__ = "0.1.0"

__all__ = ["config", "session"]
