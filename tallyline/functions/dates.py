"""Date and period parsing.

Spark's datetime patterns are strict about separators and widths, so each
accepted layout gets a regular-expression guard and its own pattern, and
impossible calendar dates come back as NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted for feed periods, tried in this order.
FEED_DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
]

# Day zero of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_layouts(text: Column, layouts) -> Column:
    """First layout whose guard matches and whose pattern yields a real date.

    Patterns have fixed places for ``yyyy``, ``MM`` and ``dd``. The text is brought into ISO order and
    cast, which takes a fraction of the time of a pattern parser."""

    def iso(fmt: str) -> Column:
        parts = [F.substring(text, fmt.index(p) + 1, len(p)) for p in ("yyyy", "MM", "dd")]
        return text if fmt == "yyyy-MM-dd" else F.concat_ws("-", *parts)

    # A guard's ``$`` also matches before a final line break.
    return F.coalesce(*[F.when(text.rlike(rx) & (F.length(text) == len(fmt)), iso(fmt).try_cast("date")) for rx, fmt in layouts])


def feed_period(c) -> Column:
    """Feed period text -> DATE. Trims blanks, accepts yyyy-MM-dd, yyyy/MM/dd
    and MM/dd/yyyy, and gives NULL for anything else, impossible dates included."""
    return parse_layouts(F.trim(_col(c)), FEED_DATE_LAYOUTS)


def first_ten_date(c) -> Column:
    """The first ten characters of a timestamp-like text as yyyy-MM-dd, else
    yyyy/MM/dd, else NULL (used for ``2020-01-31T00:00:00`` style periods)."""
    return parse_layouts(F.substring(_col(c), 1, 10), FEED_DATE_LAYOUTS[:2])


def release_period_ok(c) -> Column:
    """True when trimmed text is four digits, a dot and a month 01 to 12."""
    return F.coalesce(F.trim(_col(c)).rlike(r"^[0-9]{4}\.(0[1-9]|1[0-2])$"), F.lit(False))


def release_period(c) -> Column:
    """Release period ``yyyy.MM`` -> first day of that month; NULL if malformed."""
    t = F.trim(_col(c))
    return F.when(
        release_period_ok(c),
        F.make_date(F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"), F.lit(1)),
    )


def quarter_start(c) -> Column:
    """First day of the calendar quarter of a date."""
    return F.trunc(_col(c), "quarter")


def quarter_label(c) -> Column:
    """Date -> ``'2020 Q3'``."""
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))


def date_from_serial(c) -> Column:
    """Spreadsheet day serial (days since 1899-12-30) -> DATE."""
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(_col(c).cast("double")).cast("int"))


def date_from_label(label, year) -> Column:
    """Year-less label such as ``Feb-02`` plus a year -> DATE, NULL if invalid."""
    return F.try_to_date(F.concat_ws("-", _col(label), _col(year).cast("string")), "MMM-dd-yyyy")
