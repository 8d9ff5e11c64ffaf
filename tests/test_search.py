"""Search by fragments; all tickets are made up for the tests."""

import random

from ticketlens.operators.search import indexed_search, registrant_search, search_index, with_email
from ticketlens.sources.store import written


def test_the_index_finds_what_a_scan_finds(spark):
    rnd = random.Random(4)

    def value():
        return rnd.choice([None, "", "A", "aaaa", "Éa\U0001f600b", "".join(rnd.choice("aAb1@") for _ in range(rnd.randint(1, 12)))])

    rows = [(rnd.choice(["hk", "sg"]), f"t{k:03d}", "RACE MEN", value(), value(), "VALID", rnd.choice([None, {}, {"email": value()}]))
            for k in range(300)]
    enriched = spark.createDataFrame(rows, "region_schema string, id string, ticket_name string, barcode string, transaction_id string, "
                                           "status string, form map<string,string>")
    tickets = written(with_email(enriched), "tickets")
    index = written(search_index(tickets), "index")
    terms = ["", "a", "A1", "aaa", "aaaa", "aaaaa", "ab1", "1@ab", "éa\U0001f600", "\U0001f600b", "abababa", "zzz", "b1", "ba1@"]
    for term in terms:
        limit = rnd.choice([3, 1000])
        expected = sorted(tuple(r) for r in registrant_search(enriched, term, limit).collect())
        assert sorted(tuple(r) for r in indexed_search(index, tickets, term, limit).collect()) == expected, term
        assert expected or term in ("aaaaa", "zzz", "abababa", "ba1@", "1@ab")


def test_a_search_reads_only_the_lists_of_its_term(spark, capsys):
    tickets = spark.createDataFrame([("hk", f"{k:06d}", "RACE MEN", f"{k * 7919:09d}", None, "VALID", f"u{k}@x.example") for k in range(3000)],
                                    "region_schema string, id string, ticket_name string, barcode string, transaction_id string, "
                                    "status string, email string")
    index = written(search_index(tickets), "index")
    indexed_search(index, tickets, "0079198").explain("formatted")
    plan = capsys.readouterr().out
    assert "In(piece, [" in plan and "007" in plan and "919" in plan
    indexed_search(index, tickets, "u7").explain("formatted")
    assert "StringStartsWith(piece,u7)" in capsys.readouterr().out


def test_the_index_deals_out_tickets_and_not_their_pieces(spark, capsys):
    tickets = spark.createDataFrame([("hk", f"{k:03d}", "RACE MEN", f"b{k}", None, "VALID", None) for k in range(100)],
                                    "region_schema string, id string, ticket_name string, barcode string, transaction_id string, "
                                    "status string, email string")
    index = search_index(tickets, part=30)
    index.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Generate" not in plan.split("Exchange")[1]
    assert index.rdd.getNumPartitions() == 4
