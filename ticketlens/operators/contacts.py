"""Circles of customers: tickets that share a buyer, an e-mail address or a phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.text import email_address, is_blank
from ticketlens.operators.components import connected_components
from ticketlens.operators.frequent import MANY, join_values
from ticketlens.sources.store import written


def contact_groups(admitted: DataFrame, many: int = MANY) -> DataFrame:
    """Group the tickets that can be reached from each other over shared contacts.

    ``group_id`` is the least ``region_schema`` + ``_`` + ``id`` of the group.
    All tickets with one contact link to the least among them, so a contact that
    many tickets share costs no more than its tickets.  Contacts and groups with more
    than ``many`` tickets are joined without bringing these together in one task.
    """
    def form(key: str):
        return F.try_element_at("extraFields", F.lit(key))

    digits = F.regexp_replace(form("phone"), "[^0-9]", "")
    contacts = F.array(F.when(~is_blank("customerId"), F.concat(F.lit("c"), "customerId")),
                       F.concat(F.lit("e"), email_address(form("email"))),
                       F.when(F.length(digits) >= 7, F.concat(F.lit("p"), digits)))
    tickets = written(admitted.select("region_schema", F.col("_id").alias("id"),
                                      F.concat_ws("_", "region_schema", "_id").alias("ticket"),
                                      F.array_compact(contacts).alias("contacts")), "contacts")
    ways = tickets.select("ticket", F.explode("contacts").alias("contact"))
    first = written(ways.groupBy("contact").agg(F.min("ticket").alias("b"), F.max("ticket").alias("last"),
                                                F.count("*").alias("n")).where("b < last"), "shared-contacts")
    groups = connected_components(join_values(ways, first, "contact", "n", many).select(F.col("ticket").alias("a"), "b"), many)
    found = written(tickets.join(groups.withColumnRenamed("id", "ticket"), "ticket", "left")
                    .select("region_schema", "id", F.coalesce("component", "ticket").alias("group_id")), "groups")
    sizes = written(found.groupBy("group_id").agg(F.count("*").alias("group_size")), "group-sizes")
    return join_values(found, sizes, "group_id", "group_size", many).select("region_schema", "id", "group_id", "group_size")
