"""Text cleaning, truncation, id extraction and tokenisation as column expressions.

Everything is built-in regex work except HTML entity decoding, which needs
the full entity table: that one step is an Arrow-batched pandas UDF over
``html.unescape`` and only touches text containing ``&``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Bullet characters dropped by the plain profile.
BULLETS = "•◦▪"
WORD_TOKEN = r"[A-Za-z][A-Za-z0-9_'-]*|\d+"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@pandas_udf(StringType())
def _unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


@pandas_udf(ArrayType(StringType()))
def _unescape_array(s: pd.Series) -> pd.Series:
    def one(values):
        if values is None:
            return None
        return [html.unescape(v) if isinstance(v, str) and "&" in v else v for v in values]
    return s.map(one)


def _strip_markup(c) -> Column:
    return collapse_ws(F.regexp_replace(_c(c), r"<[^>]*>", " "))


def clean_markup_array(c) -> Column:
    """The markup profile applied to every element of an array of strings."""
    col = _c(c)
    has_amp = F.exists(col, lambda x: x.contains("&"))
    decoded = F.coalesce(_unescape_array(F.when(has_amp, col)), col)
    return F.transform(decoded, _strip_markup)


def unescape_entities(c) -> Column:
    """Decode HTML entities; only values containing ``&`` are sent to the decoder."""
    col = _c(c)
    return F.coalesce(_unescape(F.when(col.contains("&"), col)), col)


def collapse_ws(c) -> Column:
    """Runs of (Unicode) white space become one space; ends trimmed."""
    return F.regexp_replace(F.regexp_replace(_c(c), r"(?U)\s+", " "), r"^ | $", "")


def clean_markup(c) -> Column:
    """Entities decoded, then tags replaced by a space, white space collapsed, trimmed."""
    return collapse_ws(F.regexp_replace(unescape_entities(c), r"<[^>]*>", " "))


def clean_plain(c) -> Column:
    """NUL and bullet characters removed, then the markup profile."""
    return clean_markup(F.regexp_replace(_c(c), f"[\u0000{BULLETS}]", ""))


def clean_match(c) -> Column:
    """Lower-cased; anything outside a-z, 0-9, ``+#.-`` and space becomes a space; collapsed."""
    s = F.regexp_replace(F.lower(_c(c)), r"[^a-z0-9+#.\- ]", " ")
    return F.regexp_replace(F.regexp_replace(s, " +", " "), r"^ | $", "")


def clean_text(c, profile: str) -> Column:
    return {"markup": clean_markup, "plain": clean_plain, "match": clean_match}[profile](c)


def truncate(c, limit: int | None) -> Column:
    """Keep the first ``limit - 3`` characters, trailing spaces removed, plus ``...``; under 3, a plain cut."""
    col = _c(c)
    if limit is None:
        return col
    if limit < 3:
        return F.when(F.length(col) > limit, F.substring(col, 1, limit)).otherwise(col)
    cut = F.concat(F.regexp_replace(F.substring(col, 1, limit - 3), " +$", ""), F.lit("..."))
    return F.when(F.length(col) > limit, cut).otherwise(col)


def extract_ids(c, prefix: str = "TKT") -> Column:
    """``PREFIX-digits`` mentions as whole words, any case; upper-cased, distinct, first-seen order."""
    found = F.regexp_extract_all(_c(c), F.lit(rf"(?i)\b{prefix}-\d+\b"), 0)
    return F.array_distinct(F.transform(found, lambda x: F.upper(x)))


def word_tokens(c) -> Column:
    """Lower-cased tokens matching a letter-led word or a digit run (ASCII letters only)."""
    return F.transform(F.regexp_extract_all(_c(c), F.lit(WORD_TOKEN), 0), lambda x: F.lower(x))
