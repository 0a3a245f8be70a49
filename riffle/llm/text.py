"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
_SPACE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A name inside a higher-order function is evaluated once per element unless
    it is itself a lambda variable; binding it through a one-element array
    keeps long texts linear.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; no text or only white space gives an empty array."""
    trimmed = F.btrim(text, F.lit(_SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{SPACE}]+")).otherwise(
        F.array().cast("array<string>")
    )


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    each_word = F.regexp_replace(F.ltrim(text, F.lit(_SPACE_CHARS)), f"{WORD}[{SPACE}]*", "x")
    return F.coalesce(F.length(each_word), F.lit(0)).cast("long")


#: Running results are made in stretches of this length, as each step copies its stretch so far.
_STRETCH = 256


def running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """An array's running result: its first element merged into ``start``, then the next, and so on.

    ``merge`` has to be associative, such as a sum or the greater value. Stretches are
    run through on their own and then merged with all before them, which keeps long
    arrays fast.
    """

    def run(some: Column) -> Column:
        return F.aggregate(
            some,
            F.array(start),
            lambda done, x: F.array_append(done, merge(F.element_at(done, -1), x)),
        )

    def cut(all_values: Column) -> Column:
        count = F.ceil(F.size(all_values) / _STRETCH).cast("int")
        numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(numbers, lambda k: run(F.slice(all_values, k * _STRETCH + 1, _STRETCH)))

    def joined(stretches: Column) -> Column:
        totals = run(F.transform(stretches, lambda s: F.element_at(s, -1)))
        return let(
            totals,
            lambda before: F.flatten(
                F.transform(
                    stretches,
                    lambda s, k: F.transform(F.slice(s, 2, _STRETCH), lambda x: merge(F.get(before, k), x)),
                )
            ),
        )

    return let(let(values, cut), joined)
