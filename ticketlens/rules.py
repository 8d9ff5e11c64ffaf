"""Business rules shared by the operators.

Values here must stay equal to the ticketing service's conventions: they are
keyword lists, labels and bands, not tuning knobs.  The brand word that starts
athlete product names is a parameter so that another race series can reuse the
same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Rules:
    # Brand word that starts every athlete product name.
    brand: str = "RACE"

    # Ticket statuses that are admitted into the ticket table.
    admitted_statuses: tuple[str, ...] = ("VALID", "DETAILSREQUIRED")

    # Words (lower case, substring match) that make a ticket type an extra.
    extra_words: tuple[str, ...] = ("friend", "sportograf", "transfer", "complimentary")

    # Categories of athlete products.
    athlete_categories: tuple[str, ...] = ("single", "double", "relay")

    # Teammate markers: seat role (case-sensitive) and the team audit's markers.
    member_markers: tuple[str, ...] = ("ATHLETE 2", "TEAM MEMBER")
    audit_member_markers: tuple[str, ...] = ("ATHLETE 2", "ATHLETE2", "MEMBER")
    audit_excluded_word: str = "CHAMPIONSHIP"

    # Phrases of the mixed-team audit: (phrase, members, males, females).
    mixed_team_needs: tuple[tuple[str, int, int, int], ...] = (
        ("MIXED RELAY", 3, 2, 2),
        ("MIXED DOUBLES", 1, 1, 1),
    )

    # Cleaned free text that means "no answer" (lower case).
    junk_answers: tuple[str, ...] = ("na", "none", "no", "nil", "other")

    # Allowed price tiers, case-sensitive.
    price_tiers: tuple[str, ...] = ("EB", "L1", "L2", "L3", "L4")

    # Partner shop names: pattern (case-insensitive) and the excluding word.
    partner_shop_pattern: str = "PARTNERSHIP[-_\\s]*ACCESS"
    partner_shop_excluded: str = "DEPRECATED"
    partner_shop_category: str = "partneraccess"

    # Gym membership answers (case-insensitive substring, first match wins):
    # (answer phrase, status, gym form key, location form key or None).
    gym_answers: tuple[tuple[str, str, str, str | None], ...] = (
        ("I'm a member of another", "MEMBER_OTHER",
         "race_training_club_other_territory_name", "region_training"),
        ("I'm a member", "MEMBER", "local_territory_training_club", "local_territory_training"),
        ("I'm not a member", "NOT_MEMBER", "gym_club_community", None),
    )
    gym_answer_key: str = "race_training_clubs"

    # Default locality of the nationality report.
    default_locality: str = "HK"

    # Ticket groups of the category rollup: (group, category).
    rollup_groups: tuple[tuple[str, str], ...] = (
        ("All_singles", "single"),
        ("All_doubles", "double"),
        ("All_relays", "relay"),
        ("spectators", "spectator"),
    )
    total_group: str = "Total_athletes"

    # Age bands per division category: (label, low, high), bounds inclusive.
    single_bands: tuple[tuple[str, int, int], ...] = field(default_factory=lambda: (
        ("U24", 0, 24), ("25-29", 25, 29), ("30-34", 30, 34), ("35-39", 35, 39),
        ("40-44", 40, 44), ("45-49", 45, 49), ("50-54", 50, 54), ("55-59", 55, 59),
        ("60-64", 60, 64), ("65-69", 65, 69), ("70+", 70, 999),
    ))
    double_bands: tuple[tuple[str, int, int], ...] = (
        ("U29", 0, 29), ("30-39", 30, 39), ("40-49", 40, 49), ("50-59", 50, 59),
        ("60-69", 60, 69), ("70+", 70, 999),
    )
    relay_bands: tuple[tuple[str, int, int], ...] = (("U40", 0, 39), ("40+", 40, 999))

    # Built-in display rank of each division (without the brand prefix).
    division_ranks: tuple[tuple[str, int], ...] = (
        ("MEN", 1), ("WOMEN", 2), ("PRO MEN", 3), ("PRO WOMEN", 4),
        ("ADAPTIVE MEN", 5), ("ADAPTIVE WOMEN", 6),
        ("DOUBLES MEN", 10), ("DOUBLES WOMEN", 11), ("DOUBLES MIXED", 12),
        ("PRO DOUBLES MEN", 13), ("PRO DOUBLES WOMEN", 14),
        ("MENS RELAY", 20), ("WOMENS RELAY", 21), ("MIXED RELAY", 22),
        ("MENS CORPORATE RELAY", 23), ("WOMENS CORPORATE RELAY", 24),
        ("MIXED CORPORATE RELAY", 25),
    )
    default_division_rank: int = 99

    # Form key order used when a repaired form is shown for review.
    known_form_keys: tuple[str, ...] = (
        "first_name", "last_name", "email", "phone", "gender", "birth_date",
        "nationality", "region_of_residence", "returning_athlete", "returning_athlete_city",
    )

    @property
    def b(self) -> str:
        """Lower-case brand word, as used in case-insensitive name rules."""
        return self.brand.lower()

    def bands(self, category: str) -> tuple[tuple[str, int, int], ...]:
        if category == "single":
            return self.single_bands
        if category == "double":
            return self.double_bands
        return self.relay_bands


DEFAULT_RULES = Rules()
