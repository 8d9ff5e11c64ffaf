"""Orders that aren't ready to race, and whom to write to about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import email_address, is_blank


def _email() -> Column:
    return email_address(F.try_element_at("form", F.lit("email")))


def incomplete_orders(athletes: DataFrame) -> DataFrame:
    """Orders that lack teammates, ages or details, or have teammates to spare.

    A pair takes one teammate of its order, division and day, a relay team three,
    in order, so the numbers of both say how many are missing or left over without
    building the teams.  ``athletes`` are those of ``teams.athlete_rows``.
    """
    member, double = F.col("role") == "MEMBER", F.col("division_category") == "double"
    age = F.coalesce("age", F.lit(0))
    parts = (athletes.where(~is_blank("transaction_id"))
             .groupBy("region_schema", "transaction_id", "division", "division_category", "day")
             .agg(F.count("*").alias("athletes"), F.count_if(member).alias("members"), F.count_if(age == 0).alias("ages"),
                  F.count_if(F.col("status") == "DETAILSREQUIRED").alias("details"),
                  F.collect_set(email_address(F.try_element_at("form", F.lit("email")))).alias("emails")))
    places = (F.col("athletes") - F.col("members")) * F.when(double, 1).otherwise(3)
    lacking = F.when(F.col("division_category") != "single", places - F.col("members")).otherwise(0)
    orders = parts.withColumn("lacking", lacking).groupBy("region_schema", "transaction_id").agg(
        F.sum("athletes").alias("athletes"), F.sum(F.greatest("lacking", F.lit(0))).alias("missing_members"),
        F.sum(F.greatest(-F.col("lacking"), F.lit(0))).alias("spare_members"), F.sum("ages").alias("missing_ages"),
        F.sum("details").alias("open_details"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("emails")))).alias("contacts"))
    return orders.where("missing_members + spare_members + missing_ages + open_details > 0")


def athletes_without_order(athletes: DataFrame) -> DataFrame:
    """Athletes whose order id is null or blank, each with the e-mail address of its form."""
    return athletes.where(is_blank("transaction_id")).select(
        "region_schema", "id", "ticket_name", "division", "day", "role", "age", "status",
        _email().alias("email"))
