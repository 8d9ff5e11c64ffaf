"""Form columns from the settings and redeemed partner codes; all values are made up for the tests."""

from ticketlens.operators.custom import custom_fields, mark_redeemed
from ticketlens.sources.settings import form_columns


def test_form_columns_follow_the_settings(spark):
    lines = [("EVENT_CONFIGS__hk__field_Club", "gym", 1), ("EVENT_CONFIGS__hk__field_notes", "notes", 3),
             ("EVENT_CONFIGS__hk__field_CLUB", "club", 2), ("EVENT_CONFIGS__sg__field_notes", " ", 5),
             ("EVENT_CONFIGS__sg__field_notes", "notes", 4), ("EVENT_CONFIGS__sg__field_club", "unknown", 6),
             ("EVENT_CONFIGS__hk__event_id", "e1", 7), ("field_notes", "notes", 8), (None, None, 9)]
    mapping = form_columns(spark.createDataFrame(lines, "key string, value string, position int"))
    assert sorted(mapping.collect()) == [("hk", "club", "club"), ("hk", "notes", "notes"), ("sg", "club", "unknown"), ("sg", "notes", None)]
    form = {"gym": "G", "club": "C", "notes": "N"}
    tickets = spark.createDataFrame([("hk", "1", form), ("hk", "2", None), ("sg", "3", form), ("jp", "4", form)],
                                    "region_schema string, _id string, extraFields map<string,string>")
    found = custom_fields(tickets, mapping)
    assert found.columns == ["region_schema", "id", "club", "notes"]
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("1", "C", "N"), ("2", None, None), ("3", None, None), ("4", None, None)]


def test_redeemed_codes(spark):
    cells = [["p", "c", "d", " ABC "], ["p", "c", "d", "abc", "note"], ["p", "c", "d"], None, [], ["p", "c", "d", None],
             ["p", "c", "d", ""], ["p", "c", "d", "TWICE"], ["p", "c", "d", "TWO"], ["p", "c", "d", "ABC"]]
    lines = spark.createDataFrame(list(enumerate(cells)), "line_no long, cells array<string>")
    export = spark.createDataFrame([("ABC", "1"), ("TWICE", "0"), ("TWICE", " 1 "), ("TWO", "2"), ("", "1"), (None, "1"), ("X", None)],
                                   "code string, used string")
    found = {r.line_no: r.redeemed for r in mark_redeemed(lines, export).collect()}
    assert [found[k] for k in range(10)] == ["yes", "no", "", "", "", "no", "no", "yes", "no", "yes"]
