"""Dimension marts: every history version with effective dates and a current flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.functions.time import ntz_literal


def _current(invert: bool) -> F.Column:
    open_row = F.col("valid_to").isNull()
    return (~open_row if invert else open_row).alias("is_current")


def after_run(mart: DataFrame, opened: DataFrame, key: str, as_of) -> DataFrame:
    """The whole mart after a run at ``as_of`` whose new versions are ``opened``, in the mart's columns.

    Each new version ends the current one of its key.
    """
    ended = F.col("is_current") & F.col("_ends").isNotNull()
    kept = mart.join(opened.select(key, F.lit(True).alias("_ends")), key, "left").withColumns({
        "effective_to": F.when(ended, ntz_literal(as_of)).otherwise(F.col("effective_to")),
        "is_current": F.col("is_current") & ~ended})
    return kept.select(*mart.columns).unionByName(opened)


def account_mart(history: DataFrame) -> DataFrame:
    """All account versions; ``is_current`` marks the open one.  load_timestamp is not carried."""
    return history.select("account_id", "customer_id", "account_type", "balance", "currency", "created_at",
                          F.col("valid_from").alias("effective_from"), F.col("valid_to").alias("effective_to"),
                          _current(False))


def customer_mart(history: DataFrame, invert_current: bool = False) -> DataFrame:
    """All customer versions; ``is_current`` marks the open one.

    ``invert_current=True`` flags closed versions instead, for side-by-side
    comparison with customer marts that use that convention.
    """
    return history.select("customer_id", "first_name", "last_name", "email", "created_at", "load_timestamp",
                          F.col("valid_from").alias("effective_from"), F.col("valid_to").alias("effective_to"),
                          _current(invert_current))
