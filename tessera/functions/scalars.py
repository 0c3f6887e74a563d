"""Scalar Column expressions used by the identity, form and lab jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none of them is a Python UDF.  Validation is
explicit (``try_*`` plus ``raise_error``) so that a bad value fails the job in
the same way whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lab record statuses that exclude a subject, visit or specimen: cancelled (X),
# unreceived (U) and suspended (S).  A NULL status excludes the row as well.
EXCLUDED_STATUSES = ("X", "U", "S")

# English month abbreviations, in calendar order, as one lookup string.
_MONTHS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fail_when(condition: Column, message: Column | str, value: Column) -> Column:
    """Return ``value``, or fail the task with ``message`` where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg)).otherwise(value)


def pseudonym(ehb_id: Column | str) -> Column:
    """Lower-case hex MD5 of the id's decimal text (unsalted, so reversible by id holders)."""
    return F.md5(_col(ehb_id).cast("string"))


def research_id(ehb_id: Column | str) -> Column:
    """``'Z'`` followed by exactly 177 times the id, in long arithmetic (no float rounding)."""
    return F.concat(F.lit("Z"), (_col(ehb_id).cast("bigint") * F.lit(177)).cast("string"))


def universal_id(reference: Column | str, name: Column | str) -> Column:
    """The subject name for a ``'0'`` reference, else the reference padded or cut to 16 chars."""
    ref = _col(reference)
    return F.when(ref == F.lit("0"), _col(name)).otherwise(F.lpad(ref, 16, " "))


def concat_null_as_empty(a: Column | str, b: Column | str, sep: str = " ") -> Column:
    """``a || sep || b`` with NULL read as the empty string on either side."""
    return F.concat(F.coalesce(_col(a), F.lit("")), F.lit(sep), F.coalesce(_col(b), F.lit("")))


def empty_to_null(c: Column | str) -> Column:
    """Turn ``''`` into NULL; other text, white space included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def excluded_status(status: Column | str) -> Column:
    """True for a NULL status or one of the excluded codes."""
    s = _col(status)
    return s.isNull() | s.isin(*EXCLUDED_STATUSES)


def label_flag(c: Column | str, true_label: str = "No") -> Column:
    """True exactly when the label equals ``true_label``; NULL reads as false."""
    return _col(c).eqNullSafe(F.lit(true_label))


def availability_flags(location_id: Column | str, alq_status: Column | str,
                       disposal_location: int = 426) -> tuple[Column, Column]:
    """(disposed_flag, available_flag): ``'Y'`` or NULL each.

    A specimen is disposed when it sits at the disposal location, and available
    when it is neither shipped/depleted/reserved (status NULL) nor disposed.
    """
    loc = _col(location_id)
    at_disposal = loc.eqNullSafe(F.lit(disposal_location))
    disposed = F.when(at_disposal, F.lit("Y"))
    available = F.when(_col(alq_status).isNull() & ~at_disposal, F.lit("Y"))
    return disposed, available


# A decimal number as text; without the type letters that a cast would take, such as 12.5f.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def checked_cast(c: Column | str, type_name: str, what: str) -> Column:
    """Cast text to ``type_name``; non-NULL text that does not parse fails the job."""
    src = _col(c)
    text = F.when(F.trim(src).rlike(NUMBER_PATTERN), src) if type_name in ("double", "float") else src
    cast = text.try_cast(type_name)
    return fail_when(src.isNotNull() & cast.isNull(),
                     F.concat(F.lit(f"{what}: not a valid {type_name}: "), src), cast)


def checked_date(c: Column | str, what: str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date with ``fmt``; non-NULL text that does not parse fails the job."""
    src = _col(c)
    if fmt == "yyyy-MM-dd":
        parsed = F.when(src.rlike(r"^\d{4}-\d{2}-\d{2}\z"), src).try_cast("date")
    else:
        parsed = F.try_to_date(src, fmt)
    return fail_when(src.isNotNull() & parsed.isNull(),
                     F.concat(F.lit(f"{what}: not a {fmt} date: "), src), parsed)


def checked_timestamp_ntz(c: Column | str, what: str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.ffffff]`` text as a zone-less timestamp, failing on bad text."""
    src = _col(c)
    ok = src.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z")
    parsed = F.when(ok, src).try_cast("timestamp_ntz")
    return fail_when(src.isNull() | parsed.isNull(),
                     F.concat(F.lit(f"{what}: not a timestamp: "), F.coalesce(src, F.lit("NULL"))),
                     parsed)


def parse_rr_date(text: Column | str, as_of_year: Column | int | None = None) -> Column:
    """Read ``d-mon-yy`` / ``d-mon-yyyy`` text as a date with a sliding century.

    A four-digit year is taken as is.  A two-digit year ``yy`` is placed in the
    hundred-year window around ``as_of_year``: with ``c`` its century and ``r``
    its last two digits, ``r < 50`` maps 00-49 to ``c+yy`` and 50-99 to
    ``c-100+yy``; ``r >= 50`` maps 50-99 to ``c+yy`` and 00-49 to ``c+100+yy``.
    NULL gives NULL; any other text, or an impossible day, fails the job.
    """
    src = _col(text)
    if as_of_year is None:
        as_of = F.year(F.current_date())
    elif isinstance(as_of_year, int):
        as_of = F.lit(as_of_year)
    else:
        as_of = as_of_year
    pattern = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2}|\d{4})\z"
    day = F.regexp_extract(src, pattern, 1)
    mon = F.upper(F.regexp_extract(src, pattern, 2))
    yr = F.regexp_extract(src, pattern, 3)
    pos = F.position(mon, F.lit(_MONTHS))
    month = F.when((pos > 0) & ((pos - 1) % 3 == 0), (pos - 1) / 3 + 1).cast("int")
    yy = yr.try_cast("int")
    century = (as_of / 100).cast("int") * 100
    r = as_of % 100
    two_digit = (F.when(r < 50, F.when(yy < 50, century + yy).otherwise(century - 100 + yy))
                 .otherwise(F.when(yy >= 50, century + yy).otherwise(century + 100 + yy)))
    year = F.when(F.length(yr) == 4, yy).otherwise(two_digit)
    iso = F.format_string("%04d-%02d-%02d", year, month, day.try_cast("int"))
    parsed = F.when(src.rlike(pattern) & month.isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))
    return fail_when(src.isNotNull() & parsed.isNull(),
                     F.concat(F.lit("collection date: not a d-mon-yy date: "), src), parsed)
