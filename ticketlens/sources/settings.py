"""Tenant settings from the flat ``EVENT_CONFIGS__<region>__<param>`` key/value table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import is_blank
from ticketlens.rules import DEFAULT_RULES, Rules

KEY_PATTERN = r"^EVENT_CONFIGS__(.+?)__(.+)$"

# Parameters shown in the per-tenant settings row.
PIVOT_PARAMS = ("max_capacity", "start_wave", "price_tier", "price_trigger")


def settings_long(settings: DataFrame) -> DataFrame:
    """(region, param, value) for every well-formed key; other keys are ignored."""
    region = F.regexp_extract("key", KEY_PATTERN, 1)
    param = F.regexp_extract("key", KEY_PATTERN, 2)
    return (settings.select(region.alias("region"), param.alias("param"), "value")
            .where((F.col("region") != "") & (F.col("param") != "")))


def setting(settings: DataFrame, param: str, alias: str | None = None) -> DataFrame:
    """(region_schema, <param>) for one parameter; the region part names the tenant."""
    return (settings_long(settings).where(F.col("param") == param)
            .select(F.col("region").alias("region_schema"), F.col("value").alias(alias or param)))


def configured_events(settings: DataFrame) -> DataFrame:
    """(region_schema, configured_event_id): the event each tenant reports on."""
    return setting(settings, "event_id", "configured_event_id")


def tenant_flags(settings: DataFrame) -> DataFrame:
    """(region_schema, by_day, exclude_adaptive_sunday, locality) with defaults applied."""
    longf = settings_long(settings)
    wide = (longf.where(F.col("param").isin("by_day", "exclude_adaptive_sunday", "locality"))
            .groupBy(F.col("region").alias("region_schema"))
            .pivot("param", ["by_day", "exclude_adaptive_sunday", "locality"])
            .agg(F.first("value")))
    return wide.select(
        "region_schema",
        F.coalesce(F.col("by_day") == "true", F.lit(False)).alias("by_day"),
        F.coalesce(F.col("exclude_adaptive_sunday") == "true", F.lit(False)).alias("exclude_adaptive_sunday"),
        F.col("locality"),
    )


def form_columns(lines: DataFrame) -> DataFrame:
    """(region_schema, column, form_key) from lines ``EVENT_CONFIGS__<region>__field_<column>`` and their values.

    Columns are named in any case, and the last line of a column counts.  A blank
    value leaves the column without a form key.
    """
    named = settings_long(lines.select("key", F.struct("position", "value").alias("value"))).where(F.col("param").startswith("field_"))
    key = F.col("last.value")
    return (named.groupBy(F.col("region").alias("region_schema"), F.lower(F.substring("param", 7, 1000)).alias("column"))
            .agg(F.max("value").alias("last")).where("column <> ''")
            .select("region_schema", "column", F.when(~is_blank(key), key).alias("form_key")))


def event_settings_pivot(settings: DataFrame) -> DataFrame:
    """One settings row per tenant that has a non-empty schema name."""
    longf = settings_long(settings)
    schema_names = (longf.where((F.col("param") == "schema_name") & (F.col("value") != ""))
                    .select("region", F.col("value").alias("region_schema")))
    wide = (longf.where(F.col("param").isin(*PIVOT_PARAMS))
            .groupBy("region").pivot("param", list(PIVOT_PARAMS)).agg(F.first("value")))
    return (schema_names.join(wide, "region", "left")
            .select("region_schema", *PIVOT_PARAMS))


def price_tier_violations(settings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Price tier keys whose value is not exactly one of the allowed tiers."""
    return (settings_long(settings).where(F.col("param") == "price_tier")
            .where(~F.coalesce(F.col("value").isin(*rules.price_tiers), F.lit(False)))
            .select("region", F.col("value").alias("price_tier")))


def write_settings(settings: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> None:
    """Store the settings table, refusing it when any price tier is not allowed."""
    bad = price_tier_violations(settings, rules)
    if not bad.isEmpty():
        regions = [r["region"] for r in bad.select("region").limit(20).collect()]
        raise ValueError(f"invalid price tier in settings of regions {regions}")
    settings.write.mode("overwrite").parquet(path)
