"""Column expressions for standardising, coercing and parsing landed text.

All of them stay inside Spark's built-in functions so they run under
whole-stage code generation; none raises on dirty input (ANSI-safe ``try_*``
forms are used throughout).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Accepted spellings of booleans (after trimming and lower-casing).
TRUE_WORDS = ["y", "yes", "true", "1"]
FALSE_WORDS = ["n", "no", "false", "0"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_id(c) -> Column:
    """Trimmed, upper-cased identifier."""
    return F.upper(F.trim(col_of(c)))


def matches_id(c, prefix: str) -> Column:
    """True when the value is ``prefix`` followed by digits only (NULL stays NULL)."""
    return col_of(c).rlike(f"^{prefix}[0-9]+$")


def title(c) -> Column:
    """Trimmed text with initial capitals."""
    return F.initcap(F.trim(col_of(c)))


def digits_only(c) -> Column:
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def email_domain(c) -> Column:
    return F.get(F.split(col_of(c), "@"), 1)


def last_n(c, n: int) -> Column:
    s = col_of(c)
    return F.when(F.length(s) >= n, F.substring(s, -n, n))


def to_number(c, dtype: str = "double") -> Column:
    """Parse text as a number; anything else, also with a type suffix as in ``12d``, becomes NULL."""
    text = F.trim(col_of(c).cast("string"))
    return F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast(dtype))


def to_bool(c) -> Column:
    """``y/yes/true/1`` -> true, ``n/no/false/0`` -> false, anything else NULL."""
    s = F.lower(F.trim(col_of(c)))
    return F.when(s.isin(TRUE_WORDS), F.lit(True)).when(s.isin(FALSE_WORDS), F.lit(False))


def parse_timestamp(c, formats: Sequence[str]) -> Column:
    """First format that parses wins, else NULL."""
    s = F.trim(col_of(c))
    return F.coalesce(*[F.try_to_timestamp(s, F.lit(fmt)) for fmt in formats])


def parse_date(c, formats: Sequence[str]) -> Column:
    """First date format that parses wins, else NULL."""
    s = F.trim(col_of(c))
    return F.coalesce(*[F.to_date(F.try_to_timestamp(s, F.lit(fmt))) for fmt in formats])


def band(c, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """First ``value >= cut`` wins; otherwise (and for NULL) the last label."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("labels must have one more entry than cuts")
    value = col_of(c)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(value >= cut, label) if expr is None else expr.when(value >= cut, label)
    return expr.otherwise(labels[-1]) if expr is not None else F.lit(labels[-1])


def round_money(c, places: int = 2) -> Column:
    return F.round(col_of(c), places)


def stable_key(*cols) -> Column:
    """Non-negative 64-bit hash of the given columns, identical on every run."""
    return F.xxhash64(*[col_of(c) for c in cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
