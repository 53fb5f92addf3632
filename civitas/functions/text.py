"""Text cleaning for published tables: white space, thousands separators, Unicode forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex with Unicode character classes: \s then covers no-break and other Unicode spaces.
_OUTER_SPACE = r"(?U)^[\s\u200B\uFEFF]+|[\s\u200B\uFEFF]+$"
_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, newlines and no-break spaces included."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def parse_count(c: Column | str) -> Column:
    """Parse a published count: trim, drop thousands separators; anything not an integer
    (``*`` for a suppressed cell, ``-``, empty text) is null."""
    t = F.regexp_replace(trim_space(c), ",", "")
    return F.when(t.rlike(_INTEGER), t.try_cast("long"))


def strip_suffix(c: Column | str, suffix: Column) -> Column:
    """Remove ``suffix`` when the text ends with it."""
    c = _col(c)
    return F.when(F.endswith(c, suffix),
                  c.substr(F.lit(1), F.length(c) - F.length(suffix))).otherwise(c)


def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


# Column function: Unicode NFC form (composed characters), null-preserving.  Spark has no
# built-in Unicode normalisation, so this runs in Python; callers apply it to the distinct
# values of a column, never to every row of a large table.  Declared non-deterministic (the
# function is pure) so the optimizer evaluates it once instead of copying it into inferred
# join-key filters.
nfc = F.pandas_udf(_nfc_batch, T.StringType()).asNondeterministic()


def clean_name(c: Column | str) -> Column:
    """The join form of a place name: outer white space trimmed, then NFC (case kept)."""
    return nfc(trim_space(c))
