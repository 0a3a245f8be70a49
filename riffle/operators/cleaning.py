"""Cleaning: missing-value tokens, incomplete rows, column names.

These are the steps every raw input goes through before any KPI reads it.
They are pure ``DataFrame -> DataFrame`` functions and never trim or
otherwise rewrite the values they keep.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riffle.functions.names import normalised_names
from riffle.functions.text import NULL_TOKENS, null_if_token


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string-typed columns."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def replace_null_tokens(
    df: DataFrame, columns: Iterable[str] | None = None, tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Turn values equal to a missing-value token into NULL.

    Only text columns are touched (all of them unless ``columns`` is given);
    other values are unchanged and not trimmed. Running it twice equals once.
    """
    targets = set(text_columns(df) if columns is None else columns)
    toks = list(tokens)
    return df.select(
        *[null_if_token(F.col(f"`{c}`"), toks).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns]
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop every row that has a NULL in any column; repeated rows are kept."""
    return df.dropna(how="any", subset=[f"`{c}`" for c in df.columns])


def normalise_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and replace spaces with underscores.

    Raises ``ValueError`` when two names collide after normalising.
    """
    return df.toDF(*normalised_names(df.columns))


# Catalogue column names of the warehouse table definition, mapped to the
# names the KPI code reads.
CATALOGUE_DDL_NAMES: dict[str, str] = {"genre": "track_genre", "duration": "duration_ms", "artist": "artists"}


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = CATALOGUE_DDL_NAMES) -> DataFrame:
    """Rename the columns present in ``mapping``; others are left alone.

    Raises ``ValueError`` when a new name is already taken by another column.
    """
    names = [mapping.get(c, c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming {dict(mapping)} makes duplicate columns: {names}")
    return df.toDF(*names)


def clean(df: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Tokens to NULL, drop incomplete rows, normalise names."""
    return normalise_columns(drop_incomplete(replace_null_tokens(df, tokens=tokens)))
