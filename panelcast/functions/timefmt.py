"""Parsing dates and timestamps written in several text forms, and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.text import trim_unicode


def parse_day(col: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd", "y/M/d")) -> Column:
    """Date from text in the first format that parses; NULL when none does (never raises).

    A format is only tried on text holding all of its separator characters: text without them
    cannot match, and skipping the attempt avoids the costly failed-parse path on every row. Text in plain
    ISO form is cast, and only other text is trimmed and parsed by format.
    """
    raw, c = F.col(col) if isinstance(col, str) else col, trim_unicode(col)
    tries = []
    for f in formats:
        guard = F.lit(True)
        for sep in sorted({ch for ch in f if not ch.isalpha()}):
            guard = guard & c.contains(sep)
        tries.append(F.when(guard, F.try_to_date(c, f)))
    parsed = F.coalesce(*tries)
    if "yyyy-MM-dd" not in formats:
        return parsed
    at = lambda i: F.substring(raw, i, 1)
    iso = (F.length(raw) == 10) & (at(5) == "-") & (at(8) == "-") & at(10).between("0", "9")
    return F.when(iso, raw.try_cast("date")).otherwise(parsed)


def parse_day_of_timestamp(col: Column | str) -> Column:
    """Date part of ``y/M/d`` followed by one or more spaces and ``H:mm`` or ``H:mm:ss``; NULL otherwise."""
    c = trim_unicode(col)
    ok = c.rlike(r"^\d{1,4}/\d{1,2}/\d{1,2}\s+\d{1,2}:\d{2}(:\d{2})?$")
    datepart = F.regexp_extract(c, r"^(\d{1,4}/\d{1,2}/\d{1,2})", 1)
    raw = F.col(col) if isinstance(col, str) else col
    plain = raw.rlike(r"^\d{4}/\d{1,2}/\d{1,2} +\d{1,2}:\d{2}(:\d{2})?\z")
    return F.when(plain, F.translate(F.substring_index(raw, " ", 1), "/", "-").try_cast("date")).when(ok, F.try_to_date(datepart, "y/M/d"))


def month_number(day: Column, base_year: int = 2018) -> Column:
    """Continuous month index: January of ``base_year`` is 1."""
    return ((F.year(day) - base_year) * 12 + F.month(day)).cast("int")


def month_of_number(month_no: Column, base_year: int = 2018) -> tuple[Column, Column]:
    """(year, month) of a continuous month index."""
    m0 = month_no - 1
    return (F.floor(m0 / 12) + base_year).cast("int"), (F.pmod(m0, 12) + 1).cast("int")


def month_label(year: Column, month: Column) -> Column:
    """Unpadded ``year-month`` text such as ``2021-4``."""
    return F.concat_ws("-", year.cast("string"), month.cast("string"))


def parse_month_label(label: Column, base_year: int = 2018) -> Column:
    """Month index of ``yyyy-M`` text."""
    parts = F.split(label, "-")
    return ((parts.getItem(0).cast("int") - base_year) * 12 + parts.getItem(1).cast("int")).cast("int")


def calendar_columns(day: Column, origin: str | None = None) -> dict[str, Column]:
    """Year, quarter, month, ISO week, day of month, Monday-zero weekday and day of year."""
    cols = {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "iso_week": F.weekofyear(day),
        "day_of_month": F.dayofmonth(day),
        "weekday": F.weekday(day),
        "day_of_year": F.dayofyear(day),
    }
    if origin is not None:
        cols["day_index"] = F.datediff(day, F.lit(origin).cast("date"))
    return {k: v.cast("int") for k, v in cols.items()}


def week_start(day: Column) -> Column:
    """Monday of the ISO week holding ``day``."""
    return F.date_trunc("week", day).cast("date")


def iso_year(day: Column) -> Column:
    """ISO week-numbering year: the year of the Thursday of the day's week."""
    return F.year(F.date_add(week_start(day), 3)).cast("int")
