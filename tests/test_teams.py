import random

from pyspark.sql import functions as F

from ticketlens.operators import teams


ATHLETES = ("region_schema string, id string, transaction_id string, ticket_name string, division string, "
            "division_category string, day string, role string, age int")


def athletes(spark, rows):
    return spark.createDataFrame(rows, ATHLETES)


def pair_rows(order, ages, names=("RACE DOUBLES MEN", "RACE DOUBLES MEN ATHLETE 2"), div="RACE DOUBLES MEN"):
    main_age, member_age = ages
    return [("hk", f"{order}-m", order, names[0], div, "double", "SATURDAY", "MAIN", main_age),
            ("hk", f"{order}-p", order, names[1], div, "double", "SATURDAY", "MEMBER", member_age)]


def counts(spark, rows):
    got = teams.age_group_counts(teams.team_entries(athletes(spark, rows)))
    return {(r["division"], r["age_range"]): r["count"] for r in got.collect()}


def test_pair_and_lone_main(spark):
    rows = pair_rows("o1", (29, 30)) + [("hk", "o2-m", "o2", "RACE DOUBLES MEN", "RACE DOUBLES MEN", "double",
                                         "SATURDAY", "MAIN", 40)]
    c = counts(spark, rows)
    assert c[("RACE DOUBLES MEN", "U29")] == 2
    assert c[("RACE DOUBLES MEN", "Incomplete")] == 2
    assert c[("RACE DOUBLES MEN", "Total")] == 4
    assert c[("RACE DOUBLES MEN", "30-39")] == 0


def test_ages_below_zero_are_in_the_youngest_band_and_orders_count_once(spark):
    rows = pair_rows("o1", (-1, 30)) + pair_rows("o2", (0, 30)) + pair_rows("o3", (30, 32)) + [
        ("hk", f"o3-{k}", "o3", "RACE DOUBLES MEN", "RACE DOUBLES MEN", "double", "SATURDAY", "MAIN", 40) for k in range(2)]
    got = {r.age_range: r for r in teams.age_group_counts(teams.team_entries(athletes(spark, rows))).collect()}
    assert (got["U29"]["count"], got["30-39"]["count"], got["Incomplete"]["count"]) == (2, 2, 6)
    assert (got["Total"].complete_orders, got["Total"].incomplete_orders) == (2, 2)


def test_relay_with_missing_ages_is_incomplete(spark):
    div = "RACE MENS RELAY"
    rows = [("hk", "m", "o", div, div, "relay", "SUNDAY", "MAIN", 30)]
    rows += [("hk", f"x{i}", "o", f"{div} TEAM MEMBER", div, "relay", "SUNDAY", "MEMBER", None) for i in range(3)]
    c = counts(spark, rows)
    assert c[(div, "Incomplete")] == 4 and c[(div, "Total")] == 4 and c[(div, "U40")] == 0


def test_two_teams_in_one_order_are_stable(spark):
    div = "RACE MIXED RELAY"
    rows = [("hk", f"m{i}", "o", div, div, "relay", "FRIDAY", "MAIN", 30 + i) for i in range(2)]
    rows += [("hk", f"x{i}", "o", f"{div} TEAM MEMBER", div, "relay", "FRIDAY", "MEMBER", 40 + i) for i in range(6)]
    first = None
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        got = sorted((r["main_id"], tuple(r["member_ids"]), r["avg_age"])
                     for r in teams.relay_teams(teams.team_entries(athletes(spark, rows))).collect())
        first = first or got
        assert got == first
    assert first == [("m0", ("x0", "x1", "x2"), 38), ("m1", ("x3", "x4", "x5"), 40)]


def test_blank_orders_never_pair(spark):
    rows = pair_rows(" ", (30, 30)) + pair_rows(None, (30, 30))
    pairs = teams.doubles_pairs(teams.team_entries(athletes(spark, rows))).collect()
    assert len(pairs) == 2 and all(r["is_incomplete"] and r["member_id"] is None for r in pairs)


def test_bands_add_up_on_the_tables(spark, small):
    from ticketlens.plans import reports

    ag = reports.age_group_counts(spark, small)
    totals = ag.groupBy("region_schema", "division", "day").agg(
        F.sum(F.when(~F.col("age_range").isin("Total"), F.col("count"))).alias("parts"),
        F.max(F.when(F.col("age_range") == "Total", F.col("count"))).alias("total"))
    assert totals.where(F.col("parts") != F.col("total")).count() == 0
    entries = reports.race_entries(spark, small).agg(F.sum("size")).first()[0]
    assert ag.where(F.col("age_range") == "Total").agg(F.sum("count")).first()[0] == entries
