"""Column-name normalisation shared by table cleaning and play-file headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name: str) -> str:
    """Lower-case a column name and turn each space into an underscore.

    Nothing is trimmed, so ' Track ID' becomes '_track_id'.
    """
    return name.lower().replace(" ", "_")


def normalise_name_col(c: Column) -> Column:
    """The same rule as :func:`normalise_name`, as a Spark expression."""
    return F.replace(F.lower(c), F.lit(" "), F.lit("_"))


def normalised_names(names: list[str]) -> list[str]:
    """Normalise every name; two names that collide afterwards are an error."""
    out = [normalise_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return out
