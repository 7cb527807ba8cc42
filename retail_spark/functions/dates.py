"""Parsing of month/day/year date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit month and day, four-digit year.
MDY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy_date(col: str | Column, strict: bool = False) -> Column:
    """Parse month/day/year text such as ``3/7/2016`` or ``03/07/2016``.

    Surrounding blanks are ignored. Text in any other shape, an impossible
    day such as ``2/30/2016``, and null all give null, so dirty exports load
    without failing the job; ``order_lines_bad_dates`` reports those lines.
    With ``strict``, present text that is not such a date fails the query
    with the offending text in the message (null stays null).
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    parsed = F.when(text.rlike(MDY_PATTERN), F.try_to_date(text, "M/d/yyyy"))
    if not strict:
        return parsed
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unreadable month/day/year date: "), c)).cast("date"),
    ).otherwise(parsed)
