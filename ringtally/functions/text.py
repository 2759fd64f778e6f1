"""Text column functions: byte-exact key decoding, stored-total parsing, loose keys."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ringtally.session import ship_package

# An optional '-' and 1 to 19 ASCII digits; the value must also fit BIGINT.
# "\z" (not "$") so that a trailing line break never passes.
TOTAL_PATTERN = r"^-?[0-9]{1,19}\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(raw: Column | str) -> Column:
    """Binary to string, keeping the bytes exactly (no trimming or normalization).

    Spark strings are UTF-8 byte sequences compared byte by byte, so grouping
    and sorting on the result follow the raw key bytes.
    """
    return _col(raw).cast("string")


def utf8_text_replacing(raw: Column | str) -> Column:
    """Binary to string with every invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def total_value(text: Column | str) -> Column:
    """Integer value of a stored total, or NULL when the text is not valid."""
    t = _col(text)
    return F.when(t.rlike(TOTAL_PATTERN), t.try_cast("bigint"))


def total_is_valid(text: Column | str) -> Column:
    """Whether a stored total is valid; NULL text is invalid (never NULL)."""
    return F.coalesce(total_value(text).isNotNull(), F.lit(False))


def total_text(total: Column | str) -> Column:
    """Canonical decimal text of an integer total: no '+', no leading zeros."""
    return _col(total).cast("string")


def total_reason(text: Column | str) -> Column:
    """Why a stored total is invalid, first match winning; 'valid' otherwise."""
    t = _col(text)
    stripped = F.regexp_replace(t, r"^\s+|\s+\z", "")
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(F.length(t) == 0, F.lit("empty"))
        .when((stripped != t) & total_value(stripped).isNotNull(), F.lit("spaces"))
        .when(~t.rlike(INTEGER_PATTERN), F.lit("not_integer"))
        .when(total_value(t).isNull(), F.lit("overflow"))
        .otherwise(F.lit("valid"))
    )


_EDGE = re.compile(r"^[\s​]+|[\s​]+$")
_DIGITS = re.compile(r"[0-9]+")


def loose_form(raw: str | None) -> str | None:
    """The loose reading of a key: NFKC, lower case, edges trimmed, zeros dropped."""
    if raw is None:
        return None
    s = unicodedata.normalize("NFKC", raw).lower()
    s = _EDGE.sub("", s)
    if _DIGITS.fullmatch(s):
        s = s.lstrip("0") or "0"
    return s


@pandas_udf(T.StringType())
def _loose_key_udf(keys: pd.Series) -> pd.Series:
    return keys.map(loose_form)


def loose_key(key: Column | str) -> Column:
    """Column form of :func:`loose_form` (Spark has no NFKC built-in)."""
    ship_package()
    return _loose_key_udf(_col(key))
