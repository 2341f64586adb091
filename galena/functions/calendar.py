"""Calendar arithmetic and date/time text as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from galena.functions.columns import as_col


def as_date_literal(value: str | dt.date) -> Column:
    """A date literal from ISO text or a ``datetime.date``."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_boundaries(start, end) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``.

    31 Jan to 1 Feb counts one month although only a day passes; this is the
    boundary count of SQL Server's ``DATEDIFF(month, ...)``, not
    ``months_between``.
    """
    start, end = as_col(start), as_col(end)
    return (F.lit(12) * (F.year(end) - F.year(start))
            + F.month(end) - F.month(start)).cast("int")


def year_boundaries(start, end) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``."""
    return (F.year(as_col(end)) - F.year(as_col(start))).cast("int")


def parse_iso_date(text) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, impossible days included,
    gives NULL."""
    text = as_col(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  text.try_cast("date"))


def iso_date_text(date) -> Column:
    return F.date_format(as_col(date), "yyyy-MM-dd")


# English month abbreviations of C ``ctime()`` text, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

CTIME_SHAPE = r"^\S+ +[A-Z][a-z]{2} +[0-9]{1,2} +[0-9]{2}:[0-9]{2}:[0-9]{2} +[0-9]{4}$"


def ctime_from_tokens(text, tokens, clock) -> Column:
    """The timestamp of trimmed ctime ``text`` given its space-separated
    ``tokens`` and the ``clock`` token split on ``:``. Callers that parse many
    rows compute the two arrays once as columns and pass them here."""
    text, tok, hms = as_col(text), as_col(tokens), as_col(clock)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.get(tok, 1))
    built = F.try_make_timestamp_ntz(
        F.get(tok, 4).try_cast("int"), month.cast("int"), F.get(tok, 2).try_cast("int"),
        F.get(hms, 0).try_cast("int"), F.get(hms, 1).try_cast("int"),
        F.get(hms, 2).try_cast("int").cast("decimal(16,6)"))
    # make_timestamp reads second 60 as the next minute; a strict parse does not.
    second_ok = F.get(hms, 2).try_cast("int") < 60
    return F.when(text.rlike(CTIME_SHAPE) & (month > 0) & second_ok, built)


def ctime_tokens(text) -> Column:
    return F.split(F.trim(as_col(text)), " +", -1)


def parse_ctime(text) -> Column:
    """C ``ctime()`` text such as ``Fri Mar  1 00:40:51 2024`` to a zone-less
    timestamp.

    The weekday word is dropped, runs of spaces count as one, and the rest
    must read ``MMM d HH:mm:ss yyyy`` exactly; an impossible date or time
    gives NULL. The timestamp is assembled from its parts rather than through
    a pattern formatter, which is about twice as fast.
    """
    tok = ctime_tokens(text)
    return ctime_from_tokens(F.trim(as_col(text)), tok, F.split(F.get(tok, 3), ":", -1))


def format_ctime(ts) -> Column:
    """A timestamp as ``ctime()`` text: weekday, month, space-padded day,
    ``HH:mm:ss``, year."""
    ts = as_col(ts)
    return F.concat(F.date_format(ts, "EEE MMM"), F.lit(" "),
                    F.lpad(F.dayofmonth(ts).cast("string"), 2, " "), F.lit(" "),
                    F.date_format(ts, "HH:mm:ss yyyy"))
