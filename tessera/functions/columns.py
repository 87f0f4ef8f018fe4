"""Column expressions shared by the operators.

Each function takes and returns ``Column`` objects (or names), built only from
``pyspark.sql.functions``, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------------------------
# Names
# ---------------------------------------------------------------------------------------------

_CAMEL_RUN = re.compile(r"[-_\s]+([a-z])")


def camel_case_name(name: str) -> str:
    """Lower-case the name, then turn each run of ``-``, ``_`` or white space followed by a
    letter into that letter's capital: ``Adj Close`` -> ``adjClose``, ``_id`` -> ``Id``,
    ``authorId`` -> ``authorid``; ``col_1`` stays as it is (a digit is not joined)."""
    return _CAMEL_RUN.sub(lambda m: m.group(1).upper(), name.lower())


def camel_case_names(names: list[str]) -> list[str]:
    """Camel-case every name; two inputs that map to the same name are an error."""
    out = [camel_case_name(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both become {new!r}")
        seen[new] = original
    return out


# ---------------------------------------------------------------------------------------------
# Strings
# ---------------------------------------------------------------------------------------------

def literal_pattern(separator: ColumnLike) -> Column:
    """A regular expression that matches the separator text literally (``\\Q...\\E`` quoting,
    with any ``\\E`` inside the text itself re-quoted)."""
    sep = _col(separator)
    inner = F.replace(sep, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    return F.concat(F.lit("\\Q"), inner, F.lit("\\E"))


def split_by_row_delimiter(value: ColumnLike, separator: ColumnLike) -> Column:
    """Split each value on the separator held in the same row, taken literally.

    Empty pieces stay (a trailing separator gives a trailing empty string); a null value or
    separator gives null; an empty separator gives a one-element array of the whole value.
    """
    v, sep = _col(value), _col(separator)
    return (
        F.when(v.isNull() | sep.isNull(), F.lit(None))
        .when(F.length(sep) == 0, F.array(v))
        .otherwise(F.split(v, literal_pattern(sep), -1))
    )


def split_piece(value: ColumnLike, separator: str, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``value`` split on a literal separator; null when the
    value is null or has fewer pieces."""
    return F.get(F.split(_col(value), re.escape(separator), -1), index)


def element_at_or_null(array: ColumnLike, index: int) -> Column:
    """Array element by 0-based position, null when the array is null or too short."""
    return F.get(_col(array), index)


def composite_key(*parts: ColumnLike, sep: str = "_") -> Column:
    """Parts joined by ``sep``; null when any part is null (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p))
    return F.concat(*pieces)


def capitalize_first(text: ColumnLike) -> Column:
    """First character upper-cased, the rest lower-cased: ``MARY ANN`` -> ``Mary ann``.

    Unlike ``initcap`` only the very first character is raised; a leading space stays.
    """
    t = _col(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 2_147_483_647)))


def trimmed(text: ColumnLike) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def trimmed_upper(text: ColumnLike) -> Column:
    """Surrounding white space removed, then upper-cased; null stays null."""
    return F.upper(trimmed(text))


def trimmed_lower(text: ColumnLike) -> Column:
    return F.lower(trimmed(text))


def join_sorted(values: Column, sep: str = ", ") -> Column:
    """Sort an array of strings ascending and join it; null when the array is null or empty."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def group_concat(text: ColumnLike, sep: str = ", ", distinct: bool = False) -> Column:
    """Aggregate: the group's non-null values, sorted ascending and joined by ``sep``;
    null when the group has no non-null value.  ``distinct`` drops repeated values first."""
    collected = F.collect_set(_col(text)) if distinct else F.collect_list(_col(text))
    return join_sorted(collected, sep)


# ---------------------------------------------------------------------------------------------
# Dates and times
# ---------------------------------------------------------------------------------------------

def month_text(date: ColumnLike) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def decade_text(month: ColumnLike) -> Column:
    """The first three characters of ``yyyy-MM``: the decade, so 1999-12 and 2000-01 differ."""
    return F.substring(_col(month), 1, 3)


def calendar_year(date: ColumnLike) -> Column:
    return F.year(_col(date))


def month_end(ts: ColumnLike) -> Column:
    """Last calendar day of the month of a date or timestamp (leap years respected)."""
    return F.last_day(F.to_date(_col(ts)))


def month_start_back(ts: ColumnLike, months: int) -> Column:
    """First day of the month ``months`` before the month of ``ts``."""
    return F.add_months(F.trunc(F.to_date(_col(ts)), "month"), -months)


_MDY = r"^(\d+)/(\d+)/(\d+)"


def normalize_mdy_date(text: ColumnLike, window_start: int = 1950, on_error: str = "raise") -> Column:
    """Parse ``M/d/yy`` text into a date.

    A two-digit year falls in the 100 years starting at ``window_start`` (97 -> 1997 and 16 ->
    2016 for 1950); a year of any other length is literal.  Days and months past their end roll
    forward (2/30/16 -> 2016-03-01); trailing text is ignored; null stays null.  Text that does
    not start with month/day/year raises (``on_error="raise"``) or gives null (``"null"``).
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    t = _col(text)
    month = F.regexp_extract(t, _MDY, 1)
    day = F.regexp_extract(t, _MDY, 2)
    year_txt = F.regexp_extract(t, _MDY, 3)
    base_century = window_start - window_start % 100
    two_digit = F.lit(base_century) + year_txt.cast("int")
    windowed = F.when(two_digit < window_start, two_digit + 100).otherwise(two_digit)
    year = F.when(F.length(year_txt) == 2, windowed).otherwise(year_txt.cast("int"))
    built = F.date_add(
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month.cast("int") - 1),
        day.cast("int") - 1,
    )
    matches = t.rlike(_MDY)
    bad = F.raise_error(F.concat(F.lit("not a month/day/year date: "), t)) if on_error == "raise" else F.lit(None)
    return F.when(t.isNull(), F.lit(None).cast("date")).when(matches, built).otherwise(bad.cast("date"))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Exact seconds (with microseconds) from ``start`` to ``end`` as decimal(20,6).

    Both sides are wall-clock timestamps without zone; their difference is a day-time interval,
    so the result never depends on the session time zone or its daylight-saving changes.
    """
    interval = _col(end) - _col(start)
    return interval.cast("interval second").cast("decimal(20,6)")


def time_then_id_key(ts: ColumnLike, ident: ColumnLike) -> Column:
    """One exact decimal(38,0) that orders rows like the pair (``ts``, ``ident``): microseconds
    since 1970 (wall clock) times 10^20, plus the bigint id shifted to be non-negative.  Used as
    a ``max_by`` ordering it keeps the aggregation buffer fixed-width (hash aggregation), where a
    struct ordering would force a sort-based one."""
    micros = (seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts) * 1_000_000).cast("decimal(38,0)")
    shifted = _col(ident).cast("decimal(38,0)") + F.lit(str(2 ** 63)).cast("decimal(38,0)")
    return (micros * F.lit(str(10 ** 20)).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (truncated toward zero), as bigint."""
    return (seconds_between(start, end) / F.lit(86_400)).cast("bigint")


def hours_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / F.lit(3600.0)


def overdue_days(rental_date: ColumnLike, return_date: ColumnLike, days_allowed: ColumnLike) -> Column:
    """Whole days kept beyond the allowed days, at least 0; 0 when not returned or when the
    return precedes the rental.  One unit per whole 24 hours past the allowance."""
    kept = whole_days_between(rental_date, return_date)
    late = F.greatest(kept - _col(days_allowed).cast("bigint"), F.lit(0).cast("bigint"))
    returned_after = _col(return_date).isNotNull() & (_col(return_date) >= _col(rental_date))
    return F.when(returned_after, late).otherwise(F.lit(0).cast("bigint"))
