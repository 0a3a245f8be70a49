"""Column expressions for raw text values: missing-value tokens and value shapes.

Every function here returns a ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that a CSV reader turns into a missing value (pandas' default
# ``na_values``), matched against the whole value, exactly and case-sensitively.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Java regular expressions. ``\A`` and ``\z`` anchor the whole value; ``$``
# would also accept a trailing line break.
DIGITS = r"\A[0-9]+\z"
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
LISTEN_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

_MAX_DOUBLE = 1.7976931348623157e308


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the value equals one of ``tokens``; NULL stays NULL."""
    return _col(c).isin(list(tokens))


def null_if_token(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The value, or NULL when it is a missing-value token."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def is_missing(c: str | Column, text: bool, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Never-NULL flag: the value is NULL or, for a text column, a token."""
    col = _col(c)
    if text:
        return col.isNull() | col.isin(list(tokens))
    return col.isNull()


def is_digits(c: str | Column) -> Column:
    """Never-NULL flag: the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).cast("string").rlike(DIGITS), F.lit(False))


def digit_id(c: str | Column) -> Column:
    """A digits-only id as a 64-bit integer; NULL for anything else or overflow."""
    col = _col(c)
    return F.when(col.rlike(DIGITS), col.try_cast("bigint"))


def listen_ts(c: str | Column) -> Column:
    """Strict, zone-free parse of 'YYYY-MM-DD HH:MM:SS' (or 'T'), optional 1-6
    fraction digits. Impossible calendar values (30 February, hour 25) give NULL."""
    col = _col(c)
    return F.when(col.rlike(LISTEN_TIME), col.try_cast("timestamp_ntz"))


#: Parts of a written time: their letter in a format, and how many digits they have.
_TIME_PARTS = {"Y": 4, "m": 2, "d": 2, "H": 2, "M": 2, "S": 2}


def time_written_as(form: str) -> Callable[[str | Column], Column]:
    """A strict, zone-free parser for times written in one form, such as ``%d/%m/%Y %H:%M``.

    ``%Y`` stands for four digits and ``%m %d %H %M %S`` for two each; every other
    character stands for itself. A time without hour, minute or second has 0 there.
    The whole text has to fit and name a real time, else the result is NULL.
    """
    letters = re.findall("%(.)", form)
    if set(letters) - set(_TIME_PARTS) or len(set(letters)) < len(letters) or not {"Y", "m", "d"} <= set(letters):
        raise ValueError(f"not a form of a date or time: {form!r}")
    shape = "".join(
        f"([0-9]{{{_TIME_PARTS[part[1]]}}})" if part[0] == "%" else re.escape(part) for part in re.findall("%.|[^%]", form)
    )

    def parse(c: str | Column) -> Column:
        col = _col(c)

        def part(letter: str) -> Column:
            if letter not in letters:
                return F.lit("00")
            return F.regexp_extract(col, rf"\A{shape}\z", letters.index(letter) + 1)

        text = F.format_string("%s-%s-%s %s:%s:%s", *map(part, _TIME_PARTS))
        return F.when(col.rlike(rf"\A{shape}\z"), text.try_cast("timestamp_ntz"))

    return parse


def decimal_value(c: str | Column) -> Column:
    """Lenient number read: white space trimmed, plain decimal syntax only, so
    'NaN', 'inf', '-' and '1d' give NULL; a value beyond double range gives NULL."""
    text = F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def engagement_score(duration_ms: str | Column, popularity_value: str | Column) -> Column:
    """Duration times popularity over 100; NULL when either input is NULL."""
    return _col(duration_ms) * _col(popularity_value) / F.lit(100.0)
