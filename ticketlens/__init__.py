"""ticketlens: race-ticketing analytics as Spark DataFrame jobs.

Raw ticket, event and coupon records from a ticketing service become clean,
multi-tenant tables; organiser reports (sales against capacity, team and
age-group breakdowns, registration audits and repairs, demographics, partner
shops, coupons, sales growth) are lazy DataFrames built from them.

Packages:
  functions  Column builders: text cleaning, parsing and name classification.
  sources    Declared schemas, table readers, settings and sinks.
  operators  DataFrame -> DataFrame operators, grouped by subject.
  streaming  Incremental refresh of the ticket table with Structured Streaming.
  plans      Named reports wired to a folder of input tables.
"""

from ticketlens.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
