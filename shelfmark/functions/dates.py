"""Times in member identifiers, the date expressions that select members, and hand-written dates.

A time is handled as a *stamp*, the fourteen digits yyyyMMddHHmmss in UTC. Stamps sort like the times they stand for
and do not depend on the session's time zone.
"""

import datetime as dt
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LATEST = "latest"

_SEPARATORS = " :T-"
_TIME_DIGITS = "(?!0000)[0-9]{8}(?:[0-9]{4}(?:[0-9]{2})?)?"
_MIDNIGHT, _END_OF_DAY = "000000$", "235959"
_BEFORE_ALL_TIMES = "0"
_AFTER_ALL_TIMES = "9" * 14

# The accepted ways to write a date in metadata: the shape of the text and its datetime pattern.
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d{8}": "yyyyMMdd",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
    r"[A-Za-z]+ \d\d?, \d{4}": "MMMM d, yyyy",
    r"\d\d? [A-Za-z]{3} \d{4}": "d MMM yyyy",
}


def parse_date(text: Column) -> Column:
    """A date in any accepted spelling; null for anything else."""
    readings = (
        F.when(
            text.rlike(rf"\A(?!0000|.* 0000){shape}\z"), F.try_to_date(text, pattern)
        )
        for shape, pattern in _DATE_FORMATS.items()
    )
    return F.coalesce(*readings)


def _strip_separators(text: Column | str) -> Column:
    for separator in _SEPARATORS:
        text = F.replace(text, F.lit(separator))
    return text


def _normalize_time_digits(text: Column | str) -> Column:
    bare = _strip_separators(text)
    return F.when(bare.rlike(rf"\A{_TIME_DIGITS}\z"), F.rpad(bare, 14, "0"))


def parse_timestamp(text: Column | str) -> Column:
    """The timestamp that a member identifier or a bound spells; null for labels and impossible dates."""
    return F.try_to_timestamp(
        F.concat(_normalize_time_digits(text), F.lit("Z")), F.lit("yyyyMMddHHmmssX")
    )


def parse_stamp(text: Column | str) -> Column:
    """The stamp that a member identifier or a bound spells; null for labels and impossible dates."""
    return F.when(
        parse_timestamp(text).isNotNull(), F.rpad(_strip_separators(text), 14, "0")
    )


def format_stamp(stamp: Column | str) -> Column:
    """Write a stamp as yyyy-MM-dd if it is midnight, otherwise as yyyy-MM-ddTHH:mm:ss."""
    full = F.regexp_replace(stamp, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6")
    return F.regexp_replace(full, "T00:00:00", "")


def parse_expression(text: Column) -> Column:
    """Classify a date expression as struct(kind, start, end), with stamps for the times it names.

    The kinds are 'latest', 'member' (no colon), 'range' (start:end, each side empty or a time) and 'invalid'.
    """
    first = F.substring_index(text, ":", 1)
    last = F.substring_index(text, ":", -1)
    start, end = parse_stamp(first), parse_stamp(last)
    colons = F.regexp_count(text, F.lit(":"))
    is_range = (
        (colons == 1)
        & ((first == "") | start.isNotNull())
        & ((last == "") | end.isNotNull())
    )
    no_time = F.lit(None).cast("string")

    def of_kind(kind: str, start: Column = no_time, end: Column = no_time) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")
        )

    return (
        F.when(text == LATEST, of_kind(LATEST))
        .when(colons == 0, of_kind("member", start, end))
        .when(is_range, of_kind("range", start, end))
        .otherwise(of_kind("invalid"))
    )


def range_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    """The least and greatest stamp within a range. An end at midnight includes its whole day.

    Members without a time are given the stamp '', which only a range without any bound includes.
    """
    low = F.coalesce(start, F.when(end.isNull(), "").otherwise(_BEFORE_ALL_TIMES))
    high = F.coalesce(
        F.regexp_replace(end, _MIDNIGHT, _END_OF_DAY), F.lit(_AFTER_ALL_TIMES)
    )
    return low, high


def member_id_for_date(day: dt.date) -> str:
    """The identifier of a day's member, which is what an upload to 'latest' creates."""
    return f"{day:%Y%m%d}"


def date_range(start: dt.date | None = None, end: dt.date | None = None) -> str:
    """The expression for the members between two dates or times in UTC, both included. ``None`` is no bound."""
    return ":".join(f"{bound:%Y%m%dT%H%M%S}" if bound else "" for bound in (start, end))


@dataclass(frozen=True)
class DateRange:
    """One range given as an argument, held as its least and greatest stamp like ``range_limits``."""

    low: str
    high: str

    @classmethod
    def parse(cls, text: str) -> "DateRange":
        """Read 'start:end', where an empty side is open. Raises ``ValueError`` for anything else."""
        if text.count(":") != 1:
            raise ValueError(f"{text!r} is no date range: it needs exactly one ':'.")
        start, end = (_parse_bound(side) for side in text.split(":"))
        low = start or (_BEFORE_ALL_TIMES if end else "")
        return cls(low, re.sub(_MIDNIGHT, _END_OF_DAY, end) or _AFTER_ALL_TIMES)

    def contains(self, member_id: Column | str) -> Column:
        """Whether the member's time lies in the range."""
        return (
            self.may_contain(member_id) & parse_timestamp(member_id).isNotNull()
            if self.low
            else F.lit(True)
        )

    def may_contain(self, member_id: Column | str) -> Column:
        """A cheap superset of ``contains`` that parses no dates, for pruning large tables at the scan."""
        if not self.low:
            return F.lit(True)
        return F.rpad(_strip_separators(member_id), 14, "0").between(
            self.low, self.high
        )

    def excluded_spans(self) -> list[tuple[str, str]]:
        """Spans of text, each from its start to just before its end, that hold no identifier of the range.

        An identifier that follows a bound's spelling up to a digit beyond the bound is outside however it goes on.
        Unlike a stamp, such spans can be held against the least and greatest identifier of a row group.
        """
        if self.low == "":
            return []
        earlier = {
            (f"{head}0", head + digit) for head, digit in _iter_date_digits(self.low)
        }
        later = {
            (head + _next_char(digit), head + _next_char("9"))
            for head, digit in _iter_date_digits(self.high)
        }
        return sorted((start, end) for start, end in earlier | later if start < end)


def _iter_date_digits(stamp: str) -> Iterator[tuple[str, str]]:
    """Each digit of a stamp's day, as yyyyMMdd and as yyyy-MM-dd, after the text that precedes it."""
    for day in (stamp[:8], f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}"):
        yield from (
            (day[:at], character)
            for at, character in enumerate(day)
            if character.isdigit()
        )


def _next_char(character: str) -> str:
    return chr(ord(character) + 1)


def _parse_bound(side: str) -> str:
    if not side:
        return ""
    digits = re.sub(f"[{_SEPARATORS}]", "", side)
    if not re.fullmatch(_TIME_DIGITS, digits):
        raise ValueError(f"{side!r} is no date or time.")
    stamp = digits.ljust(14, "0")
    dt.datetime.fromisoformat(f"{stamp[:8]}T{stamp[8:]}")
    return stamp
