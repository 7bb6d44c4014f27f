"""Shared inputs of the jobs: decoded captured messages and per-table versions.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
source tables (``change_log``, ``capture_tables`` and the three extracts).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.time import instant_literal
from changeyard.operators import cdc
from changeyard.schemas import SPECS, TableSpec
from changeyard.sources import tables

# The capture window of the bank the jobs are configured for: extracts were
# taken at CAPTURE_START and the daily refresh runs at midnight UTC from
# FIRST_RUN to LAST_RUN inclusive.
CAPTURE_START = dt.datetime(2025, 2, 1)
FIRST_RUN = dt.datetime(2025, 2, 2)
LAST_RUN = dt.datetime(2025, 4, 2)
DEFAULT_AS_OF = LAST_RUN


def captured_names(spark: SparkSession, base: str) -> list[str]:
    """Names of the tables the capture settings mark as captured."""
    return tables.captured_table_names(tables.capture_settings(spark, base))


def decoded_messages(spark: SparkSession, base: str) -> DataFrame:
    """Distinct decoded messages of the captured tables."""
    return cdc.captured_messages(tables.change_log(spark, base), captured_names(spark, base))


def versions(spark: SparkSession, base: str, spec: TableSpec, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Versions of one table: extract rows (``_lsn`` -1) and non-empty after-images, copies included.

    With ``as_of``, only messages that reached the broker before it.  Topic and
    time are filtered in the scan, so messages of other tables and later ones
    are never decoded.
    """
    log = tables.change_log(spark, base)
    if as_of is not None:
        log = log.filter(F.col("timestamp") < instant_literal(as_of))
    names = [name for name in captured_names(spark, base) if name == spec.name]
    images = cdc.image_rows(cdc.delivered_messages(log, names), spec)
    return cdc.extract_rows(tables.extract(spark, base, spec), spec).unionByName(images)


def spec(name: str) -> TableSpec:
    """The declared spec of a captured table."""
    return SPECS[name]
