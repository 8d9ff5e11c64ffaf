import datetime as dt
import hashlib

from pyspark.sql import functions as F

from ticketlens.functions import classify, text


def one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_gender_and_yes_no(spark):
    # bilingual and dirty answers of the kind the registration form delivers
    assert one(spark, text.standard_gender("v"), ["Female 女性", "man", "MEN", "women", "", None, "Male,"]) == \
        ["Female", None, "Male", "Female", None, None, None]
    assert one(spark, text.yes_no("v"), ["Yes 是", "Yes,", "no", "NO 否", "N/A", None]) == \
        [True, None, False, False, None, None]


def test_age_at_birthdays(spark):
    as_of_28 = F.to_date(F.lit("2023-02-28"))
    as_of_01 = F.to_date(F.lit("2023-03-01"))
    births = ["2000-02-29", "1990-5-2", "31/12/1990", "2000-02-30", None]
    assert one(spark, text.age_at("v", as_of_28), births) == [22, 32, None, None, None]
    assert one(spark, text.age_at("v", as_of_01), births) == [23, 32, None, None, None]


def test_iso_utc_parses_offsets(spark):
    got = one(spark, text.iso_utc("v"), ["2024-02-17T18:55:30.199+08:00", "2024-02-17T10:55:30.199Z", "", "x"])
    assert got[0] == got[1] == dt.datetime(2024, 2, 17, 10, 55, 30, 199000)
    assert got[2] is None and got[3] is None


def test_clean_free_text_and_slug(spark):
    # gym names as typed into the form, including non-Latin ones
    assert one(spark, text.clean_free_text("v"), ["N/A", "Iron-Gym #1", "健身房", "  Pulse   Athletics ", "x"]) == \
        [None, "IronGym 1", None, "Pulse Athletics", None]
    assert one(spark, text.category_slug("v"), ["VIP / Media Pass", "/a  b/", None, "//"]) == \
        ["VIP-Media-Pass", "a-b", None, ""]


def test_first_addon(spark):
    df = spark.createDataFrame([([(" ", "p1"), (" Race Shirt ", "p2")],), ([],), (None,), ([(None, "x")],)],
                               "a array<struct<name:string,productId:string>>")
    assert [r[0] for r in df.select(text.first_addon("a")).collect()] == ["Race Shirt", None, None, None]


def test_category_and_days(spark):
    names = ["Complimentary RACE DOUBLES MEN", "RACE DOUBLES MEN | Friday", "RACE MENS RELAY", "Spectator | Sunday",
             "RACE MEN | Saturday", "Friday + Sunday", "", None]
    assert one(spark, classify.ticket_category("v"), names) == \
        ["extra", "double", "relay", "spectator", "single", "single", "single", "single"]
    assert one(spark, classify.event_day("v"), ["Friday + Sunday", "no day", "thursday"]) == \
        ["sunday", "saturday", "thursday"]
    assert one(spark, classify.audit_day("v"), ["Friday + Sunday", "no day"]) == ["FRIDAY", "NONE"]


def test_division_and_capacity_group(spark):
    names = ["RACE MEN Saturday", "RACE MEN with Adaptive | Friday", "RACE MEN | Friday",
             "RACE WOMEN PRO | Sunday", "RACE DOUBLES WOMEN PRO | Sunday", "RACE MIXED DOUBLES | Sunday",
             "RACE MIXED CORPORATE RELAY TEAM MEMBER | Sunday", "RACE DOUBLES MIXED ATHLETE 2 | Friday"]
    assert one(spark, classify.division("v"), names) == [
        None, "RACE ADAPTIVE MEN", "RACE MEN", "RACE PRO WOMEN", "RACE PRO DOUBLES WOMEN", None,
        "RACE MIXED CORPORATE RELAY", "RACE DOUBLES MIXED"]
    df = spark.createDataFrame([(n,) for n in names + ["RACE MEN Spectator", "Spectator | Friday",
                                                         "Friend Pass"]], "v string")
    got = [r[0] for r in df.select(classify.capacity_group("v", classify.ticket_category("v"))).collect()]
    assert got == ["RACE MEN with Adaptive", "RACE MEN with Adaptive", "RACE MEN with Adaptive", "RACE PRO WOMEN",
                   "RACE PRO DOUBLES WOMEN", None, "RACE MIXED CORPORATE RELAY", "RACE DOUBLES MIXED",
                   "RACE MEN with Adaptive", "SPECTATOR", None]


def test_team_role(spark):
    assert one(spark, classify.team_role("v"), ["RACE DOUBLES MEN ATHLETE 2", "RACE DOUBLES MIXED ATHLETE2",
                                                "RACE MENS RELAY TEAM MEMBER", "RACE MEN", "team member"]) == \
        ["MEMBER", "MAIN", "MEMBER", "MAIN", "MAIN"]


def test_rule_columns_are_built_once_and_stay_correct(spark):
    a = classify.ticket_category("v")
    assert classify.ticket_category("v") is a
    assert classify.ticket_category(F.col("v")) is not classify.ticket_category(F.col("v"))
    names = ["RACE MEN | SATURDAY", "Spectator Pass", "RACE Doubles Mixed", "Photo transfer", None]
    assert one(spark, a, names) == one(spark, classify.ticket_category(F.col("v")), names) == \
        ["single", "spectator", "double", "extra", "single"]


def test_keys_and_display_labels(spark):
    from ticketlens.functions import labels
    df = spark.createDataFrame([("e1", "t1", None, "Total_athletes"), ("e2", "t2", "s9", "RACE MEN with Adaptive"),
                                ("e3", "t3", "", "all__singles")], "e string, t string, s string, g string")
    rows = df.select(labels.surrogate_key("e", "t", "s"), labels.hashed_key("e", "t"),
                     labels.group_title("g")).collect()
    assert [r[0] for r in rows] == ["e1_t1", "e2_t2_s9", "e3_t3_"]
    assert rows[0][1] == hashlib.md5(b"e1_t1").hexdigest()
    assert [r[2] for r in rows] == ["Total Athletes", "Race men with adaptive", "All  Singles"]
    ts = spark.createDataFrame([(dt.datetime(2024, 2, 17, 13, 5, 9),)], "ts timestamp_ntz")
    got = ts.select(labels.report_time("ts"), labels.report_time("ts", labels.LAST_UPDATED_FORMAT),
                    labels.event_date(F.to_date(F.lit("2024-05-04")))).first()
    assert tuple(got) == ("2024-02-17 21:05:09", "17 February 2024 09:05PM", "05/04/2024")


def test_rule_columns_with_unhashable_rules_are_built_each_time(spark):
    from dataclasses import replace

    from ticketlens.rules import DEFAULT_RULES
    rules = replace(DEFAULT_RULES, extra_words=["friend", "transfer"])
    assert one(spark, classify.ticket_category("v", rules), ["Friend Pass", "Sportograf photos"]) == ["extra", "single"]
