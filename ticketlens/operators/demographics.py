"""Who the ticket holders are: nationality, locality, residence, gyms, returning athletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.operators.events import with_type
from ticketlens.rules import DEFAULT_RULES, Rules


def audience_counts(enriched: DataFrame, catalog: DataFrame, flags: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tickets per tenant, audience and country, and whether the country is the tenant's own.

    Tickets count if they have a country or a nationality, and a type of athletes
    or spectators.  Every tenant with tickets has a row for both audiences, if
    need be with count 0.
    """
    audience = (F.when(F.col("ticket_category").isin(*rules.athlete_categories), F.lit("athletes"))
                .when(F.col("ticket_category") == "spectator", F.lit("spectators")))
    counts = F.col("ticket_type_id").isNotNull() & (F.col("country").isNotNull() | F.col("nationality").isNotNull())
    per = (with_type(enriched.drop("ticket_name"), catalog, rules)
           .groupBy("region_schema", audience.alias("audience"), "country").agg(F.count_if(counts).alias("count")))
    none = [F.struct(F.lit(a).alias("audience"), F.lit(None).cast("string").alias("country"), F.lit(0).cast("long").alias("count"))
            for a in ("athletes", "spectators")]
    rows = (per.select("region_schema", F.inline(F.array(F.struct("audience", "country", "count"), *none)))
            .where(F.col("audience").isNotNull()).groupBy("region_schema", "audience", "country").agg(F.sum("count").alias("count")))
    locality = flags.select("region_schema", "locality")
    return rows.join(locality, "region_schema", "left").select(
        *rows.columns, F.coalesce(F.col("country") == F.coalesce("locality", F.lit(rules.default_locality)), F.lit(False)).alias("local"))


def country_names_ci(countries: DataFrame) -> DataFrame:
    """Country name per upper-cased code (one per code) for case-insensitive lookup."""
    return (countries.groupBy(F.upper("code").alias("_ucode"))
            .agg(F.min_by("country", "code").alias("_cname")))


def nationality_top_k(enriched: DataFrame, catalog: DataFrame, countries: DataFrame, flags: DataFrame,
                      k: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Local country (rank 0), top-k foreign countries (1..k) and Other Countries (k+1) per audience.

    A code in any case and the country's name count together.
    """
    counts, names = audience_counts(enriched, catalog, flags, rules), country_names_ci(countries)
    named = (counts.join(names, F.upper("country") == F.col("_ucode"), "left")
             .groupBy("region_schema", "audience", "local", F.coalesce("_cname", "country").alias("name"))
             .agg(F.sum("count").alias("count")).where("count > 0 OR name IS NULL"))
    order = Window.partitionBy("region_schema", "audience", "local").orderBy(
        F.col("name").isNull(), F.desc("count"), "name")
    top = F.when(F.col("local"), F.lit(0)).when(F.col("name").isNull(), F.lit(k + 1)).otherwise(
        F.least(F.row_number().over(order), F.lit(k + 1)))
    return (named.select("*", top.alias("rank")).groupBy("region_schema", "audience", "rank")
            .agg(F.min("name").alias("name"), F.sum("count").alias("count"))
            .select("region_schema", "audience", "rank",
                    F.when(F.col("rank") > k, F.lit("Other Countries")).otherwise(F.col("name")).alias("country"), "count"))


def locality_share(enriched: DataFrame, catalog: DataFrame, flags: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Local and international totals with whole-number percentages (half to even), where there are tickets."""
    rows = (audience_counts(enriched, catalog, flags, rules).groupBy("region_schema", "audience")
            .agg(F.coalesce(F.sum(F.when(F.col("local"), F.col("count"))), F.lit(0)).alias("local"), F.sum("count").alias("_total"))
            .where("_total > 0").withColumn("international", F.col("_total") - F.col("local")))

    def pct(c: Column) -> Column:
        return F.bround(c.cast("decimal(20,0)") * 100 / F.col("_total").cast("decimal(20,0)"), 0).cast("int")

    return rows.select("region_schema", "audience", "local", "international",
                       pct(F.col("local")).alias("local_pct"), pct(F.col("international")).alias("international_pct"))


def residence_distribution(profile: DataFrame, countries: DataFrame) -> DataFrame:
    """Tickets per place of residence; exact country codes show the country name."""
    rows = (profile.where(F.col("region_of_residence").isNotNull())
            .groupBy("region_schema", "region_of_residence").agg(F.count(F.lit(1)).alias("count")))
    c = countries.select(F.col("code").alias("region_of_residence"), F.col("country").alias("_cname"))
    return (rows.join(c, "region_of_residence", "left")
            .select("region_schema", "region_of_residence",
                    F.coalesce("_cname", "region_of_residence").alias("label"), "count"))


def gym_details(enriched: DataFrame, countries: DataFrame) -> DataFrame:
    """Tickets per raw gym answer, gym, gym location and ticket country, with display values."""
    keys = ["region_schema", "is_gym_affiliate", "gym_affiliate", "gym_affiliate_location", "country"]
    rows = (enriched.where(F.col("is_gym_affiliate").isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("count")))
    c = countries.select(F.col("code").alias("_code"), F.col("country").alias("_cname"))
    place = F.coalesce("gym_affiliate_location", rows["country"])
    j = rows.join(c, place == c["_code"], "left")
    return j.select(
        *keys,
        F.col("is_gym_affiliate").alias("membership_type"),
        F.coalesce("gym_affiliate", F.lit("Not Specified")).alias("gym"),
        F.coalesce("_cname", place, F.lit("Not Specified")).alias("location"),
        "count")


def gym_membership_totals(profile: DataFrame) -> DataFrame:
    """Tickets per gym membership answer."""
    return (profile.where(F.col("is_gym_affiliate").isNotNull())
            .groupBy("region_schema", F.col("is_gym_affiliate").alias("membership_type"))
            .agg(F.count(F.lit(1)).alias("total")))


def returning_athletes(profile: DataFrame) -> DataFrame:
    """Ticket holders who say they return, overall and to this city, per tenant."""
    return (profile.groupBy("region_schema")
            .agg(F.count_if(F.coalesce("is_returning_athlete", F.lit(False))).alias("returning"),
                 F.count_if(F.coalesce("is_returning_athlete_to_city", F.lit(False))).alias("returning_to_city")))
