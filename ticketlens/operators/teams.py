"""Team reconstruction and age-group reports.

Teams are not stored: an order (transaction) holds main tickets and teammate
tickets.  Within an order, division and day, mains and members are numbered by
name and id; main n takes member n (doubles) or members 3n-2..3n (relays).
Numbering windows are partitioned by order, so no group is larger than an
order; tickets without an order id never pair and are kept apart from the
windows, so a blank order id cannot become one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions.classify import division, division_category, team_role
from ticketlens.functions.reuse import reusable
from ticketlens.functions.text import is_blank
from ticketlens.operators.events import with_type
from ticketlens.rules import DEFAULT_RULES, Rules


def athlete_rows(enriched: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Athlete tickets with catalogue name and category, division, day, role and answers; those without a type drop out."""
    rows = with_type(enriched.where(F.col("ticket_type_id").isNotNull()).drop("ticket_name"), catalog, rules,
                     division=lambda name: division(name, rules),
                     division_category=lambda name: division_category(division(name, rules)),
                     role=lambda name: team_role(name, rules))
    return (rows.where(F.col("ticket_category").isin(*rules.athlete_categories))
            .withColumn("day", F.upper("ticket_event_day")).drop("ticket_event_day"))


def athlete_divisions(athletes: DataFrame) -> DataFrame:
    return athletes.select("region_schema", "id", "transaction_id", "ticket_name", "division",
                           "division_category", "day", "role", "age")


def team_entries(athletes: DataFrame) -> DataFrame:
    """Every race entry in one pass: singles, doubles pairs and relay teams.

    Team tickets with an order id are numbered by (ticket_name, id) within
    (order, division, day, role); main n forms a team with member n (doubles)
    or members 3n-2..3n (relays).  One window and one aggregation replace the
    self-joins: teams are groups of at most four rows.  Singles and tickets
    without an order id are their own group (keyed by ticket id), so a blank
    order id never becomes one large group; such members have no team.
    """
    rows = athletes.where(F.col("division").isNotNull()).select(
        "region_schema", "id", "transaction_id", "ticket_name", "division", "division_category", "day",
        "role", "age")
    has_order = ~is_blank("transaction_id")
    team_ticket = F.col("division_category") != "single"
    numbered = team_ticket & has_order
    rows = rows.where(~(team_ticket & ~has_order & (F.col("role") == "MEMBER")))
    w = Window.partitionBy("region_schema", "division", "day", "role", F.when(numbered, F.col("transaction_id")),
                           F.when(~numbered, F.col("id"))).orderBy("ticket_name", "id")
    seat = F.when(numbered, F.row_number().over(w))
    rows = rows.select("*", seat.alias("seat"), numbered.alias("_numbered"))
    is_head = (F.col("role") == "MAIN") | ~team_ticket
    team_no = (F.when(is_head | (F.col("division_category") == "double"), F.col("seat"))
               .otherwise(F.floor((F.col("seat") - 1) / 3).cast("int") + 1))
    g = rows.groupBy(
        "region_schema", "division", "division_category", "day",
        F.when(F.col("_numbered"), F.col("transaction_id")).alias("_order"),
        team_no.alias("_team"),
        F.when(~F.col("_numbered"), F.col("id")).alias("_solo"),
    ).agg(
        F.max(F.when(is_head, F.struct("id", "age", "transaction_id"))).alias("head"),
        F.sort_array(F.collect_list(F.when(~is_head, F.struct(
            F.col("seat").alias("s"), F.col("id").alias("m_id"), F.col("age").alias("m_age"))))).alias("ms"),
    ).where(F.col("head").isNotNull())
    ms = F.col("ms")
    head_ok = _usable(F.col("head.age")) & ~is_blank(F.col("head.transaction_id"))
    members_ok = F.forall(ms, lambda m: _usable(m["m_age"]))
    cat = F.col("division_category")
    size = F.when(cat == "single", 1).when(cat == "double", 2).otherwise(4)
    complete = head_ok & members_ok & (F.size(ms) == F.when(cat == "single", 0).when(cat == "double", 1)
                                       .otherwise(3))
    total = F.aggregate(ms, F.col("head.age").cast("long"), lambda acc, m: acc + m["m_age"])
    age = (F.when(~complete, F.lit(None)).when(cat == "single", F.col("head.age"))
           .otherwise(F.floor(total / size)))
    return g.select(
        "region_schema", F.col("head.transaction_id").alias("transaction_id"), "division", "division_category",
        "day", F.col("head.id").alias("main_id"), F.transform(ms, lambda m: m["m_id"]).alias("member_ids"),
        size.alias("size"), age.cast("int").alias("age"), (~complete).alias("is_incomplete"))


def _usable(age: Column) -> Column:
    """Whether an age is given; one below zero, of a birth date to come, belongs to the youngest band."""
    return F.coalesce(age != 0, F.lit(False))


def doubles_pairs(entries: DataFrame) -> DataFrame:
    """One row per doubles main with its same-numbered member, average age and completeness."""
    return entries.where(F.col("division_category") == "double").select(
        "region_schema", "transaction_id", "division", "day", "main_id",
        F.get(F.col("member_ids"), 0).alias("member_id"), F.col("age").alias("avg_age"), "is_incomplete")


def relay_teams(entries: DataFrame) -> DataFrame:
    """One row per relay main with members 3n-2..3n of its order, average age and completeness."""
    return entries.where(F.col("division_category").isin("relay", "corporate_relay")).select(
        "region_schema", "transaction_id", "division", "day", "main_id", "member_ids",
        F.col("age").alias("avg_age"), "is_incomplete")


def race_entries(entries: DataFrame) -> DataFrame:
    """One row per race entry (single, pair or team) with size, age and completeness."""
    return entries.select("region_schema", F.col("main_id").alias("entry_id"), "transaction_id", "division",
                          "division_category", "day", "size", "age", "is_incomplete")


def band_table(spark, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(ticket_category, age_range, band_rank) for every division category, Incomplete and Total last."""
    rows = []
    for cat in DIVISION_CATEGORIES:
        bands = rules.bands(cat)
        for i, (label, _, _) in enumerate(bands, start=1):
            rows.append((cat, label, i))
        rows.append((cat, "Incomplete", len(bands) + 1))
        rows.append((cat, "Total", len(bands) + 2))
    return spark.createDataFrame(rows, "ticket_category string, age_range string, band_rank int")


DIVISION_CATEGORIES = ("single", "double", "relay", "corporate_relay")


@reusable
def age_band(category: str, age: str, rules: Rules = DEFAULT_RULES) -> Column:
    """Band label of a complete entry; the first band is open below and the last above."""
    category, age = F.col(category), F.col(age)
    expr = None
    for cat in DIVISION_CATEGORIES:
        bands = rules.bands(cat)
        for i, (label, lo, hi) in enumerate(bands):
            cond = (category == cat) & (age <= hi if i < len(bands) - 1 else F.lit(True))
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_labels(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Distinct band labels of all division categories, in first-seen order."""
    labels: list[str] = []
    for cat in DIVISION_CATEGORIES:
        for label, _, _ in rules.bands(cat):
            if label not in labels:
                labels.append(label)
    return labels


@reusable
def band_cells(rules: Rules = DEFAULT_RULES) -> Column:
    """Per row of band sums (b0.., inc_n, tot_n): the (age_range, count) cells of its category's bands."""
    labels = band_labels(rules)

    def cells(cat: str) -> Column:
        items = [F.struct(F.lit(lab).alias("age_range"), F.col(f"b{labels.index(lab)}").alias("count"))
                 for lab, _, _ in rules.bands(cat)]
        items += [F.struct(F.lit("Incomplete").alias("age_range"), F.col("inc_n").alias("count")),
                  F.struct(F.lit("Total").alias("age_range"), F.col("tot_n").alias("count"))]
        return F.array(*items)

    per_cat = None
    for cat in DIVISION_CATEGORIES:
        c = F.col("ticket_category") == cat
        per_cat = F.when(c, cells(cat)) if per_cat is None else per_cat.when(c, cells(cat))
    return per_cat


def age_group_counts(entries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """People per age band per division and day, with Incomplete, Total and order counts.

    Each entry weighs its size.  Entries are summed per order first and then per
    division, so that orders are counted without a second pass.  Every band is a
    conditional sum; the bands of the division's category are then unpacked into
    rows, so empty bands show 0 and bands plus Incomplete equal Total by
    construction.
    """
    labels = band_labels(rules)
    inc = F.col("is_incomplete")
    band = F.when(~inc, age_band("division_category", "age", rules))
    order = F.when(~is_blank("transaction_id"), F.col("transaction_id"))
    e = entries.select("region_schema", "division", "day", F.col("division_category").alias("ticket_category"),
                       order.alias("order"), "size", inc.alias("inc"), band.alias("band"))
    sums = {f"b{i}": F.when(F.col("band") == lab, F.col("size")).otherwise(0) for i, lab in enumerate(labels)}
    sums |= {"inc_n": F.when(F.col("inc"), F.col("size")).otherwise(0), "tot_n": F.col("size")}
    keys, named = ["region_schema", "division", "day", "ticket_category"], F.col("order").isNotNull()
    per_order = e.groupBy(*keys, "order").agg(
        F.count_if(~F.col("inc")).alias("whole"), F.count_if("inc").alias("parts"), *[F.sum(v).alias(c) for c, v in sums.items()])
    agg = per_order.groupBy(*keys).agg(
        F.count_if(named & (F.col("whole") > 0)).alias("complete_orders"),
        F.count_if(named & (F.col("parts") > 0)).alias("incomplete_orders"), *[F.sum(c).alias(c) for c in sums])
    return agg.select("region_schema", "division", "day", F.explode(band_cells(rules)).alias("c"), "ticket_category",
                      "complete_orders", "incomplete_orders").select(
        "region_schema", "division", "day", "c.age_range", "c.count", "ticket_category",
        "complete_orders", "incomplete_orders")


def age_groups_combined(age_groups: DataFrame) -> DataFrame:
    """Band counts summed over race days per division."""
    return (age_groups.groupBy("region_schema", "division", "ticket_category", "age_range")
            .agg(F.sum("count").cast("long").alias("count")))


def age_group_matrix(age_groups: DataFrame, flags: DataFrame) -> DataFrame:
    """Each band's count and share of its division total, per day or over all days by tenant setting."""
    f = flags.select("region_schema", "by_day")
    by_day = (age_groups.join(f.where(F.col("by_day")), "region_schema", "left_semi")
              .select("region_schema", "division", "day", "age_range", "count"))
    combined = (age_groups_combined(age_groups.join(f.where(F.col("by_day")), "region_schema", "left_anti"))
                .select("region_schema", "division", F.lit("ALL").alias("day"), "age_range", "count"))
    rows = by_day.unionByName(combined)
    w = Window.partitionBy("region_schema", "division", "day")
    total = F.max(F.when(F.col("age_range") == "Total", F.col("count"))).over(w)
    share = F.when(F.coalesce(total, F.lit(0)) == 0, F.lit(0.0)).otherwise(F.col("count") / total)
    return rows.select("*", share.cast("double").alias("share"))


def average_age(athletes: DataFrame) -> DataFrame:
    """Mean age of individual athletes (members included) per division."""
    rows = athletes.where(F.col("division").isNotNull() & F.coalesce(F.col("age") > 0, F.lit(False)))
    cat = F.when(F.col("division_category") == "corporate_relay", F.lit("relay")).otherwise(
        F.col("division_category"))
    return (rows.groupBy("region_schema", "division", cat.alias("category"))
            .agg(F.avg("age").alias("mean_age"), F.count(F.lit(1)).alias("athletes")))


def division_catalog(athletes: DataFrame) -> DataFrame:
    """Divisions and race days that have sales, with display labels."""
    return (athletes.where(F.col("division").isNotNull())
            .select("region_schema", "division", "day", "division_category").distinct()
            .select("region_schema", "division", "day",
                    F.concat_ws(" | ", "division", "day").alias("label"),
                    F.col("division_category").alias("category")))


def division_rank_map(rules: Rules = DEFAULT_RULES) -> Column:
    B = rules.brand.upper()
    return F.create_map(*[x for name, rank in rules.division_ranks for x in (F.lit(f"{B} {name}"), F.lit(rank))])


def ordered_age_report(age_groups: DataFrame, capacity: DataFrame, flags: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Age-group rows with the label and ranks that fix their display order."""
    cap_rank = (capacity.groupBy("region_schema", F.lower("ticket_group").alias("_g"))
                .agg(F.min("sort_order").alias("cap_rank")))
    bands = band_table(age_groups.sparkSession, rules).select("ticket_category", "age_range", "band_rank")
    j = (age_groups.join(flags.select("region_schema", "by_day"), "region_schema", "left")
         .join(cap_rank, (age_groups["region_schema"] == cap_rank["region_schema"])
               & (F.lower(age_groups["division"]) == cap_rank["_g"]), "left")
         .drop(cap_rank["region_schema"])
         .join(bands, ["ticket_category", "age_range"], "left"))
    label = F.when(F.coalesce(F.col("by_day"), F.lit(False)), F.concat_ws(" | ", "division", "day")) \
        .otherwise(F.col("division"))
    group_rank = F.coalesce(F.col("cap_rank"), division_rank_map(rules)[F.col("division")],
                            F.lit(rules.default_division_rank))
    return j.select("region_schema", label.alias("label"), "division", "day", "age_range", "ticket_category",
                    "count", group_rank.cast("int").alias("group_rank"), F.col("band_rank").cast("int"))
