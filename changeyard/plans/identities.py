"""Jobs that find which records describe one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.operators import cdc, identities
from changeyard.schemas import CUSTOMERS
from changeyard.sources import tables


def customer_identities(spark: SparkSession, base: str) -> DataFrame:
    """Customer records that belong to one person, linked by every email address they ever had.

    Deleted customers and replaced addresses count, so that someone who comes
    back under a new record is recognised.
    """
    images = cdc.image_rows(cdc.delivered_messages(tables.change_log(spark, base), [CUSTOMERS.name]), CUSTOMERS)
    records = tables.extract(spark, base, CUSTOMERS).select("id", "email").union(images.select("id", "email"))
    people = identities.same_owner(records.select("id", identities.plain_email(F.col("email")).alias("value")))
    return people.select(F.col("id").alias("customer_id"), F.col("root").alias("person_id"),
                         F.col("members").alias("records"))
