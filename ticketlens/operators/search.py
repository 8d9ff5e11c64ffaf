"""Registrant search: find tickets by barcode, order id or e-mail fragment.

``registrant_search`` scans the tickets.  For many searches, write the table of
``search_index`` once: ``indexed_search`` reads only the parts of it that hold
pieces of the term, and finds the same tickets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELDS = ("barcode", "transaction_id", "email")
FOUND = ("region_schema", "id", "ticket_name", "barcode", "transaction_id", "status")

#: Characters per piece of the index.
PIECE = 3

#: Tickets per part of the index. Parquet writes so many ids once per file, and refers to them by short numbers.
PART = 30_000


def with_email(enriched: DataFrame) -> DataFrame:
    """The columns that a search shows and looks at; ``email`` is read from the registration form."""
    return enriched.select(*FOUND, F.try_element_at(F.col("form"), F.lit("email")).alias("email"))


def _first(hits: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` smallest ids of each tenant with their rank.

    This is a window group limit, so each task keeps only its smallest ids before the shuffle.
    """
    w = Window.partitionBy("region_schema").orderBy("id")
    return hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def registrant_search(enriched: DataFrame, term: str, limit: int = 5, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Up to ``limit`` tickets per tenant, smallest id first, where a field contains ``term`` in any case."""
    hit = reduce(lambda a, b: a | b, [F.coalesce(F.lower(f).contains(term.lower()), F.lit(False)) for f in fields])
    return _first(with_email(enriched).where(hit).select(*FOUND), limit)


def search_index(tickets: DataFrame, fields: tuple[str, ...] = FIELDS, part: int = PART) -> DataFrame:
    """Every piece of three characters of the fields, with the ticket, field and position it is from.

    The last pieces of a field are shorter, down to the empty one, so that short
    terms find them.  There are dozens of pieces per ticket, so tickets are dealt out and
    not their pieces: every part of the index has ``part`` tickets or so, and its rows are
    ordered by piece.  A search reads the places of its pieces in each part.  Tickets are
    counted first and should be stored.
    """
    parts = max(1, math.ceil(tickets.count() / part))
    values = F.array(*[F.struct(F.lit(k).cast("byte").alias("field"), F.lower(f).alias("value")) for k, f in enumerate(fields)])
    dealt = tickets.select("region_schema", "id", *fields).repartition(parts, "region_schema", "id")
    rows = dealt.select("region_schema", "id", F.explode(values).alias("v")).where("v.value IS NOT NULL")
    at = F.explode(F.sequence(F.lit(1), F.char_length("v.value") + 1)).alias("at")
    piece = F.substring(F.col("v.value"), F.col("at"), F.lit(PIECE))
    pieces = rows.select("region_schema", "id", "v", at).select(piece.alias("piece"), "region_schema", "id", "v.field", "at")
    return pieces.sortWithinPartitions("piece", "region_schema", "id")


def _pieces(term: str) -> dict[str, list[int]]:
    """Pieces that cover a term side by side, each with its places in the term."""
    places: dict[str, list[int]] = {}
    for k in sorted({*range(0, len(term) - PIECE + 1, PIECE), len(term) - PIECE}):
        places.setdefault(term[k:k + PIECE], []).append(k)
    return places


def _holds(term: str) -> Column:
    return F.col("piece").startswith(term) if len(term) < PIECE else F.col("piece").isin(*_pieces(term))


def indexed_search(index: DataFrame, tickets: DataFrame, term: str, limit: int = 5) -> DataFrame:
    """The result of ``registrant_search``, from the written table of ``search_index``.

    A term of three characters or more is found where all its pieces stand one
    after the other, so no text is compared.  ``tickets`` are those of
    ``with_email``; only the few tickets found are looked up there.
    """
    term = term.lower()
    hits = index.where(_holds(term))
    if len(term) >= PIECE:
        places = _pieces(term)
        starts = reduce(lambda c, p: c.when(F.col("piece") == p, F.array(*[F.col("at") - k for k in places[p]])), places, F)
        hits = (hits.select("region_schema", "id", "field", F.explode(starts).alias("start"))
                .groupBy("region_schema", "id", "field", "start").count().where(F.col("count") == sum(map(len, places.values()))))
    found = _first(hits.select("region_schema", "id").distinct(), limit)
    # At most ``limit`` rows per tenant.
    return tickets.join(F.broadcast(found), ["region_schema", "id"]).select(*FOUND, "rank")
