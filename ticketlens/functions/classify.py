"""Classification of ticket product names.

The ticketing service has no structured product attributes: category, race
day, division, sales group and team role are all read from the product name.
Each rule is a first-match-wins ``when`` chain folded from the phrase lists in
:mod:`ticketlens.rules`, so the whole classification stays JVM-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.rules import DEFAULT_RULES, Rules
from ticketlens.functions.reuse import reusable


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


def _chain(cases: list[tuple[Column, Column | str]], otherwise: Column | None = None) -> Column:
    expr = None
    for pred, value in cases:
        v = F.lit(value) if isinstance(value, str) else value
        expr = F.when(pred, v) if expr is None else expr.when(pred, v)
    if otherwise is not None:
        expr = expr.otherwise(otherwise)
    return expr


@reusable
def ticket_category(name: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """extra, double, relay, spectator or single, from the lower-cased name."""
    n = F.coalesce(F.lower(_col(name)), F.lit(""))
    return _chain([
        (_any([n.contains(w) for w in rules.extra_words]), "extra"),
        (n.contains("double"), "double"),
        (n.contains("relay"), "relay"),
        (n.contains("spectator"), "spectator"),
    ], F.lit("single"))


# Race days in the order the stored day rule tests them; saturday is the default.
STORED_DAY_ORDER = ("sunday", "saturday", "friday", "thursday")
# Race days in the order the audit day rule tests them; NONE is the default.
AUDIT_DAY_ORDER = ("thursday", "friday", "saturday", "sunday")


@reusable
def event_day(name: Column | str) -> Column:
    """Stored race day (lower case): sunday, saturday, friday, thursday; default saturday."""
    n = F.coalesce(F.lower(_col(name)), F.lit(""))
    return _chain([(n.contains(d), d) for d in STORED_DAY_ORDER], F.lit("saturday"))


@reusable
def audit_day(name: Column | str) -> Column:
    """Audit race day (upper case): THURSDAY..SUNDAY in that precedence; default NONE."""
    n = F.coalesce(F.lower(_col(name)), F.lit(""))
    return _chain([(n.contains(d), d.upper()) for d in AUDIT_DAY_ORDER], F.lit("NONE"))


def _relay_phrases(b: str) -> list[str]:
    return [f"{b} womens corporate relay", f"{b} mens corporate relay", f"{b} mixed corporate relay",
            f"{b} womens relay", f"{b} mens relay", f"{b} mixed relay"]


def _pro_cases(n: Column, b: str, guard: Column) -> list[tuple[Column, str]]:
    return [
        (guard & (n.contains(f"{b} pro women") | n.contains(f"{b} women pro")), f"{b} pro women".upper()),
        (guard & (n.contains(f"{b} pro men") | n.contains(f"{b} men pro")), f"{b} pro men".upper()),
        (guard & (n.contains(f"{b} pro doubles women") | n.contains(f"{b} doubles women pro")),
         f"{b} pro doubles women".upper()),
        (guard & (n.contains(f"{b} pro doubles men") | n.contains(f"{b} doubles men pro")),
         f"{b} pro doubles men".upper()),
    ]


def _doubles_cases(n: Column, b: str, guard: Column) -> list[tuple[Column, str]]:
    return [(guard & n.contains(p), p.upper())
            for p in (f"{b} doubles women", f"{b} doubles men", f"{b} doubles mixed")]


@reusable
def division(name: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Demographic division of an athlete product, or null.

    Works on the lower-cased part of the name before the first ' | '.
    """
    b = rules.b
    n = F.lower(F.substring_index(_col(name), " | ", 1))
    yes = F.lit(True)
    cases: list[tuple[Column, str]] = [(n.contains(p), p.upper()) for p in _relay_phrases(b)]
    cases += _pro_cases(n, b, yes)
    cases += [(n == f"{b} men", f"{b} men".upper()), (n == f"{b} women", f"{b} women".upper())]
    cases += [
        (n.contains(f"{b} adaptive men") | n.contains(f"{b} men with adaptive"), f"{b} adaptive men".upper()),
        (n.contains(f"{b} adaptive women") | n.contains(f"{b} women with adaptive"),
         f"{b} adaptive women".upper()),
    ]
    cases += _doubles_cases(n, b, yes)
    return _chain(cases)


@reusable
def division_category(label: Column | str) -> Column:
    """corporate_relay, relay, double or single, read from a division label."""
    d = _col(label)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(d.contains("CORPORATE RELAY"), "corporate_relay")
            .when(d.contains("RELAY"), "relay")
            .when(d.contains("DOUBLES"), "double")
            .otherwise("single"))


@reusable
def capacity_group(name: Column | str, category: Column | str, rules: Rules = DEFAULT_RULES,
                   for_shops: bool = False) -> Column:
    """Sales capacity group of a product name; adaptive athletes join the open group.

    Works on the whole lower-cased name.  Relay groups match anywhere; the other
    groups need the name to start with the brand word.  Spectators form
    'SPECTATOR' and extras have no group.  ``for_shops`` applies the partner-shop
    variant: spectators have no group and a name that mentions relay can only
    take a relay group.
    """
    b = rules.b
    B = rules.brand.upper()
    n = F.lower(_col(name))
    cat = _col(category)
    guard = n.startswith(b)
    if for_shops:
        guard = guard & ~n.contains("relay")
    cases: list[tuple[Column, str]] = [(cat == "extra", None)]
    cases += [(n.contains(p), p.upper()) for p in _relay_phrases(b)]
    cases += _pro_cases(n, b, guard)
    cases += [
        (guard & (n.rlike(f"^{b} men(?!.*relay)") | n.contains(f"{b} adaptive men")), f"{B} MEN with Adaptive"),
        (guard & (n.rlike(f"^{b} women(?!.*relay)") | n.contains(f"{b} adaptive women")),
         f"{B} WOMEN with Adaptive"),
    ]
    cases += _doubles_cases(n, b, guard)
    if not for_shops:
        cases += [(cat == "spectator", "SPECTATOR")]
    expr = None
    for pred, value in cases:
        v = F.lit(value).cast("string")
        expr = F.when(pred, v) if expr is None else expr.when(pred, v)
    return expr


@reusable
def team_role(name: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """MEMBER when the name carries a teammate marker (case-sensitive), else MAIN."""
    n = _col(name)
    return F.when(_any([n.contains(m) for m in rules.member_markers]), F.lit("MEMBER")).otherwise(F.lit("MAIN"))
