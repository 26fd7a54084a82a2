"""Column expressions used across the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for "no value" in exported spreadsheets and CSV files.
NULL_TOKENS = ("NULL", "nan", "NaN")

# A plain decimal number after the decimal comma has been turned into a point.
_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_label(c) -> Column:
    """Trim and lower-case a categorical label (channels, statuses, types)."""
    return F.lower(F.trim(col_(c)))


def normalize_name(c) -> Column:
    """Trim, collapse inner runs of spaces to one, and lower-case a name."""
    return F.lower(F.regexp_replace(F.trim(col_(c)), " +", " "))


def parse_number(c, scale: int = 2) -> Column:
    """Parse exported text such as ``'87,5%'`` or ``' 6,25 '`` into a double.

    Trims, drops one trailing ``%`` without dividing, turns the decimal comma
    into a point and rounds half-up to ``scale`` places.  Placeholders
    (``NULL``, ``nan``, ``NaN``), blanks and anything that is not a plain
    decimal number become NULL.
    """
    s = F.trim(col_(c))
    s = F.regexp_replace(s, "%$", "")
    s = F.trim(F.regexp_replace(s, ",", "."))
    valid = s.rlike(_NUMBER_PATTERN) & ~F.trim(col_(c)).isin(*NULL_TOKENS)
    parsed = F.round(s.try_cast("decimal(38,10)"), scale).cast("double")
    return F.when(valid, parsed)


def is_missing_token(c) -> Column:
    """True when a text value is NULL or one of the NULL placeholders after trimming."""
    return col_(c).isNull() | F.trim(col_(c)).isin(*NULL_TOKENS)


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(col_(c)), "month")


def week_start(c, first_day: str = "sunday") -> Column:
    """Latest Sunday (or Monday) on or before the day."""
    d = F.to_date(col_(c))
    if first_day == "sunday":
        return F.date_sub(d, F.dayofweek(d) - 1)
    if first_day == "monday":
        return F.date_sub(d, F.weekday(d))
    raise ValueError(f"unknown week start {first_day!r}")


def months_between_calendar(later, earlier) -> Column:
    """Calendar months between two dates: 12 x year difference + month difference."""
    a, b = col_(later), col_(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def path_parts(c, sep: str = ",") -> Column:
    """Split a delimited path, trim each part and drop empty parts."""
    parts = F.transform(F.split(col_(c), sep), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != F.lit(""))


def safe_ratio(num, den) -> Column:
    """num / den, NULL when den is zero or NULL."""
    return F.try_divide(col_(num), col_(den))


def pct(num, den) -> Column:
    """100 x num / den, NULL when den is zero."""
    return F.try_divide(col_(num) * F.lit(100.0), col_(den))


def ceil_to(c, multiple: int) -> Column:
    """Round up to a multiple (prices are quoted in steps of 100)."""
    return F.ceil(col_(c) / F.lit(float(multiple))) * F.lit(float(multiple))


def decision_status(c) -> Column:
    """'approved' for 1, 'rejected' for 0 and 'pending' for NULL."""
    x = col_(c)
    return F.when(x == 1, "approved").when(x == 0, "rejected").when(x.isNull(), "pending")


def day_name(c) -> Column:
    """English weekday name such as 'Sunday'."""
    return F.date_format(F.to_date(col_(c)), "EEEE")


def iso_weekday(c) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return F.weekday(F.to_date(col_(c))) + 1


def is_weekday(c) -> Column:
    """True from Monday to Friday."""
    return F.weekday(F.to_date(col_(c))) < 5


def tokens(c) -> Column:
    """Lower-cased maximal runs of Unicode letters; digits and punctuation separate."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(r"(\p{L}+)"), 1)


def without_words(arr, words) -> Column:
    """Array with the given words removed."""
    banned = F.array(*[F.lit(w) for w in sorted(words)]) if words else F.array().cast("array<string>")
    return F.filter(col_(arr), lambda t: ~F.array_contains(banned, t))
