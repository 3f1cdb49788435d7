"""School-calendar column functions.

A school year starts on 1 July. All functions take and return ``Column`` objects,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHOOL_YEAR_FORMATS = ("long", "short", "first_year", "second_year")


def school_first_year(day: Column) -> Column:
    """Calendar year in which the school year of ``day`` starts: months before July belong to the previous year."""
    return (F.year(day) - (F.month(day) < 7).cast("int")).cast("int")


def school_year(day: Column, fmt: str = "long") -> Column:
    """School-year label of ``day``.

    ``long`` gives ``2023-2024``, ``short`` gives ``23-24`` (both years modulo 100,
    two digits each, so 1999 gives ``99-00``), ``first_year`` and ``second_year``
    give the two calendar years as integers.
    """
    first = school_first_year(day)
    second = first + 1
    if fmt == "long":
        return F.format_string("%d-%d", first, second)
    if fmt == "short":
        return F.format_string("%02d-%02d", F.pmod(first, F.lit(100)), F.pmod(second, F.lit(100)))
    if fmt == "first_year":
        return first
    if fmt == "second_year":
        return second.cast("int")
    raise ValueError(f"unknown school year format {fmt!r}; expected one of {SCHOOL_YEAR_FORMATS}")


def term_id(first_year: Column, quarter: int | Column = 0) -> Column:
    """SIS term id: ``(first_year - 1990) * 100 + quarter``; 2019 gives 2900."""
    q = quarter if isinstance(quarter, Column) else F.lit(quarter)
    return ((first_year - 1990) * 100 + q).cast("int")


def year_id(termid: Column) -> Column:
    """SIS year id of a term id: the whole part of ``termid / 100`` (truncated toward zero)."""
    return (termid.cast("long") / F.lit(100)).cast("int")


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")


def iso_week(day: Column) -> Column:
    """ISO-8601 week number of ``day``."""
    return F.weekofyear(day).cast("int")


def week_label(day: Column) -> Column:
    """English month abbreviation and two-digit day, for example ``Sep 02``."""
    return F.date_format(day, "MMM dd")


def date_spine(start: Column, end: Column) -> Column:
    """Array of every day from ``start`` to ``end`` inclusive; empty when ``end`` precedes ``start``."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )
