"""Coupon series, coupons, distributed-code lists and their usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import category_slug, strip
from ticketlens.operators.ranking import rank_within

COUPON_COLUMNS = ("region_schema", "id", "code", "name", "active", "used", "is_used", "is_tracked", "category",
                  "coupon_series_id")


def coupon_series_load(series_feed: DataFrame) -> DataFrame:
    """Coupon series per tenant; a missing active flag reads true."""
    return series_feed.select("region_schema", F.col("_id").alias("id"), "name",
                              F.coalesce(F.col("active"), F.lit(True)).alias("active"))


def tracked_code_load(codes: DataFrame) -> DataFrame:
    """Distributed codes per tenant, trimmed, with a slugged category; the last listing wins."""
    c = codes.select("region_schema", "line_no", strip("Code").alias("code"), "Category")
    return (c.where(F.col("code").isNotNull() & (F.col("code") != ""))
            .groupBy("region_schema", "code")
            .agg(F.max_by(F.struct("Category"), F.col("line_no")).alias("v"))
            .select("region_schema", "code", category_slug(F.col("v.Category")).alias("category")))


def coupon_verdicts(coupon_feed: DataFrame, series: DataFrame, tracked: DataFrame) -> DataFrame:
    """Active coupons with their tracking columns and ``reason`` (null when kept).

    Reasons in order: null_name, unknown_series, duplicate_code (another active
    coupon of the tenant has the same code and a smaller id).
    """
    cand = coupon_feed.where(F.coalesce(F.col("active"), F.lit(False)))
    known = series.select("region_schema", F.col("id").alias("couponSeriesId"), F.lit(True).alias("_known"))
    first_id = (cand.where(F.col("code").isNotNull()).groupBy("region_schema", "code")
                .agg(F.min("_id").alias("_first_id")))
    dup = F.coalesce(F.col("_id") > F.col("_first_id"), F.lit(False))
    j = (cand.join(known, ["region_schema", "couponSeriesId"], "left")
         .join(first_id, ["region_schema", "code"], "left"))
    reason = (F.when(F.col("name").isNull(), F.lit("null_name"))
              .when(F.col("_known").isNull(), F.lit("unknown_series"))
              .when(dup, F.lit("duplicate_code")))
    t = tracked.select("region_schema", "code", F.col("category"), F.lit(True).alias("_tracked"))
    v = j.withColumn("reason", reason).join(t, ["region_schema", "code"], "left")
    return v.select(
        "region_schema", F.col("_id").alias("id"), "code", "name", "active", "used",
        F.coalesce(F.col("used") > 0, F.lit(False)).alias("is_used"),
        F.coalesce(F.col("_tracked"), F.lit(False)).alias("is_tracked"),
        "category", F.col("couponSeriesId").alias("coupon_series_id"), "reason")


def kept_coupons(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("reason").isNull()).select(*COUPON_COLUMNS)


def rejected_coupons(verdicts: DataFrame) -> DataFrame:
    return verdicts.where(F.col("reason").isNotNull())


def coupon_series_summary(series: DataFrame, coupons: DataFrame) -> DataFrame:
    """Code counters per series; series without coupons show zeros."""
    c = (coupons.groupBy("region_schema", F.col("coupon_series_id").alias("series_id"))
         .agg(F.count(F.lit(1)).alias("total_codes"),
              F.count_if("is_used").alias("used_codes"),
              F.count_if("is_tracked").alias("tracked_codes"),
              F.count_if(F.col("is_tracked") & F.col("is_used")).alias("tracked_used_codes")))
    s = series.select("region_schema", F.col("id").alias("series_id"), F.col("name").alias("series_name"))
    j = s.join(c, ["region_schema", "series_id"], "left")

    def z(n: str):
        return F.coalesce(F.col(n), F.lit(0)).cast("long")

    return j.select(
        "region_schema", F.concat("region_schema", F.lit("_"), "series_id").alias("id"), "series_id", "series_name",
        z("total_codes").alias("total_codes"), z("used_codes").alias("used_codes"),
        (z("total_codes") - z("used_codes")).alias("unused_codes"),
        z("tracked_codes").alias("tracked_codes"), z("tracked_used_codes").alias("tracked_used_codes"),
        (z("tracked_codes") - z("tracked_used_codes")).alias("tracked_unused_codes"))


def coupon_usage(coupons: DataFrame) -> DataFrame:
    """Usage of tracked coupons per coupon name, highest percentage first."""
    rows = (coupons.where(F.col("is_tracked")).groupBy("region_schema", "name")
            .agg(F.count(F.lit(1)).alias("total"), F.count_if("is_used").alias("used")))
    pct = F.round(F.col("used").cast("decimal(20,0)") * 100 / F.col("total").cast("decimal(20,0)"), 2) \
        .cast("decimal(5,2)")
    rows = rows.select("region_schema", "name", "total", "used", (F.col("total") - F.col("used")).alias("unused"),
                       pct.alias("usage_pct"))
    rows = rows.withColumn("usage_text", F.concat(F.format_number("usage_pct", 2), F.lit("%")))
    return rank_within(rows, ["region_schema"], [F.desc("usage_pct"), F.asc("name")])


def untracked_used_codes(coupons: DataFrame, tracked: DataFrame) -> DataFrame:
    """Redeemed coupons whose code was never distributed."""
    return (coupons.where(F.col("is_used")).join(tracked.select("region_schema", "code"),
                                                  ["region_schema", "code"], "left_anti")
            .select("region_schema", "code", "name", "used", F.lit("UNTRACKED_USED").alias("status")))


def coupon_kpis(series: DataFrame, series_summary: DataFrame, untracked: DataFrame) -> DataFrame:
    """Headline coupon figures per tenant with a series."""
    s = (series_summary.groupBy("region_schema")
         .agg(F.count(F.lit(1)).alias("series"), F.sum("tracked_codes").alias("tracked"),
              F.sum("tracked_used_codes").alias("tracked_used"),
              F.sum("tracked_unused_codes").alias("tracked_unused")))
    u = untracked.groupBy("region_schema").agg(F.count(F.lit(1)).alias("untracked_used"))
    rate = F.when(F.col("tracked") > 0, F.col("tracked_used") * 100.0 / F.col("tracked"))
    return (s.join(u, "region_schema", "left")
            .select("region_schema", F.col("series").cast("long"), F.col("tracked").cast("long"),
                    F.col("tracked_used").cast("long"), F.col("tracked_unused").cast("long"),
                    rate.cast("double").alias("usage_rate"),
                    F.coalesce("untracked_used", F.lit(0)).cast("long").alias("untracked_used")))


def distributed_code_status(coupons: DataFrame, series: DataFrame) -> DataFrame:
    """Every tracked coupon as USED or UNUSED, ranked used first, then series name and code."""
    s = series.select("region_schema", F.col("id").alias("coupon_series_id"), F.col("name").alias("series_name"))
    rows = (coupons.where(F.col("is_tracked")).join(s, ["region_schema", "coupon_series_id"], "left")
            .select("region_schema", "code", "series_name", "category", "used",
                    F.when(F.col("is_used"), F.lit("USED")).otherwise(F.lit("UNUSED")).alias("status")))
    return rank_within(rows, ["region_schema"], [F.desc("status"), F.asc_nulls_last("series_name"),
                                                 F.asc_nulls_last("code")])
