"""Registration audits: team headcounts, gender mismatches, mixed teams, under-age athletes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.classify import audit_day
from ticketlens.functions.text import is_blank
from ticketlens.operators.ranking import rank_within
from ticketlens.rules import DEFAULT_RULES, Rules


def team_headcount_audit(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Teammate tickets sold per team ticket type on the same day against the expected count.

    Runs on the summary (one row per type), so the containment join is between
    two catalogue-sized sides.
    """
    s = summary.where(F.col("ticket_category").isin("double", "relay"))
    u = F.upper("ticket_name")
    is_member = reduce(lambda a, b: a | b, [u.contains(m) for m in rules.audit_member_markers])
    base = F.substring_index(u, " | ", 1)
    for m in rules.audit_member_markers:
        base = F.replace(base, F.lit(m), F.lit(""))
    base = F.trim(base)
    s = s.select("*", is_member.alias("_member"), base.alias("_base"))
    mains = s.where(~F.col("_member") & ~u.contains(rules.audit_excluded_word)).alias("m")
    members = s.where(F.col("_member")).select(
        "region_schema", "event_id", "ticket_event_day", F.col("_base").alias("mb"),
        F.col("total_count").alias("mc")).alias("x")
    cond = ((F.col("m.region_schema") == F.col("x.region_schema")) & (F.col("m.event_id") == F.col("x.event_id"))
            & (F.col("m.ticket_event_day") == F.col("x.ticket_event_day")) & F.col("x.mb").contains(F.col("m._base")))
    j = mains.join(members, cond, "left")
    agg = (j.groupBy("m.region_schema", "m.event_id", "m.ticket_type_id", "m.ticket_name", "m.total_count",
                     "m.ticket_category", "m.ticket_event_day")
           .agg(F.coalesce(F.sum("x.mc"), F.lit(0)).cast("long").alias("member_count")))
    factor = F.when(F.col("ticket_category") == "double", 1).otherwise(3)
    status = F.when(F.col("member_count") == F.col("total_count") * factor, F.lit("OK")).otherwise(F.lit("MISMATCH"))
    return agg.select("region_schema", "ticket_type_id", "ticket_name", F.col("total_count").alias("main_count"),
                      "member_count", "ticket_category", "ticket_event_day", status.alias("status"))


def gender_mismatch_audit(athletes: DataFrame) -> DataFrame:
    """Athlete tickets whose gender contradicts a men or women product, with per-product counts.

    The count per (name, gender) is a grouped aggregate joined back; it is
    bounded by the catalogue, so the join is a broadcast even when one product
    holds most tickets.
    """
    n = F.col("ticket_name")
    mismatch = (~n.contains("MIXED")
                & (((F.col("gender") == "Male") & n.contains("WOMEN"))
                   | ((F.col("gender") == "Female") & n.contains("MEN") & ~n.contains("WOMEN"))))
    rows = athletes.where(F.coalesce(mismatch, F.lit(False))).select(
        "region_schema", "id", "barcode", "ticket_name", "gender", audit_day("ticket_name").alias("day"))
    counts = rows.groupBy("region_schema", "ticket_name", "gender").agg(F.count(F.lit(1)).alias("count"))
    return rows.join(counts, ["region_schema", "ticket_name", "gender"], "inner").select(
        "region_schema", "id", "barcode", "ticket_name", "gender", "day", "count")


def mixed_team_audit(athletes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Orders whose mixed tickets have the wrong member count or gender balance."""
    phrases = F.array(*[F.lit(p) for p, _, _, _ in rules.mixed_team_needs])
    a = athletes.where(~is_blank("transaction_id")).select(
        "region_schema", "transaction_id", "role", "gender",
        F.explode(F.filter(phrases, lambda p: F.col("ticket_name").contains(p))).alias("phrase"))
    rows = (a.groupBy("region_schema", "transaction_id", "phrase")
            .agg(F.count_if(F.col("role") == "MEMBER").alias("members"),
                 F.count_if(F.col("gender") == "Male").alias("males"),
                 F.count_if(F.col("gender") == "Female").alias("females")))
    need = F.create_map(*[x for p, m, ml, fe in rules.mixed_team_needs
                          for x in (F.lit(p), F.struct(F.lit(m).alias("m"), F.lit(ml).alias("ml"),
                                                       F.lit(fe).alias("fe")))])
    nd = need[F.col("phrase")]
    return rows.select("region_schema", "transaction_id", "phrase", "members", "males", "females",
                       (F.col("members") != nd["m"]).alias("wrong_members"),
                       ((F.col("males") != nd["ml"]) | (F.col("females") != nd["fe"])).alias("wrong_ratio"))


def underage_athletes(athletes: DataFrame) -> DataFrame:
    """Athletes aged 18 or under, split into under_16 and 17_to_18, youngest first."""
    rows = athletes.where(F.col("age").isNotNull() & (F.col("age") <= 18)).select(
        "region_schema", "id",
        F.when(F.col("age") <= 16, F.lit("under_16")).otherwise(F.lit("17_to_18")).alias("age_group"),
        "barcode", "ticket_name", "ticket_category", "age")
    return rank_within(rows, ["region_schema", "age_group"], [F.asc("age"), F.asc("id")])
