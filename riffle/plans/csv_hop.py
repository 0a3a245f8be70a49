"""What a table loses when it passes through CSV files without a schema.

A CSV file keeps neither types nor the difference between a text such as ``None``
and a missing value. Reading it back means to guess both; here every value takes
part in the guess, and what the guess changes is reported.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import quality
from riffle.operators.cleaning import replace_null_tokens
from riffle.sources import staging


def inferred_types(text: DataFrame) -> dict[str, str]:
    """The type that all values of each text column fit: bigint, double or string."""
    return {r.column_name: r.data_type for r in quality.column_types({"text": text}).collect()}  # one row per column


def read_csv_typed(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read a staged CSV folder, missing-value tokens as NULL and every column in its inferred type.

    Times stay text. A column of integers with one beyond 64 bits is read as double.
    """
    text = replace_null_tokens(staging.read_csv_text(spark, folder, columns))
    types = inferred_types(text)
    whole = [c for c in columns if types[c] == "bigint"]
    if whole:
        lost = text.agg(*[F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast("bigint").isNull()).alias(c) for c in whole])
        types |= {c: "double" for c, n in lost.first().asDict().items() if n}
    return text.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in columns])


def hop_changes(datasets: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Stage each dataset as CSV under ``root``, read it back and compare, one row per column.

    ``stored_type`` and ``read_type`` are the types before and after, ``n_missing``
    counts missing values after reading, ``n_lost`` those among them that had a
    value before. A stored NULL always reads as missing, so the difference of the
    two counts is exact and rows need not be matched.
    """
    parts = []
    for name, df in datasets.items():
        staging.write_csv(df, f"{root}/{name}")
        copy = staging.read_csv_text(df.sparkSession, f"{root}/{name}", df.columns)
        nulls = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        stored = F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("stored_type"), F.col(f"`{f.name}`").alias("n_null"))
                for f in df.schema.fields
            ]
        )
        profile = quality.column_profile(copy, quality.DatasetChecks(name), wanted=["missing_values", "data_types"])
        read = profile.groupBy("dataset", "column_name").agg(
            F.max("detail").alias("read_type"), F.max("n").alias("n_missing")
        )
        parts.append(read.join(nulls.select(F.inline(stored)), "column_name"))
    return reduce(DataFrame.unionByName, parts).select(
        "dataset", "column_name", "stored_type", "read_type", "n_missing", (F.col("n_missing") - F.col("n_null")).alias("n_lost")
    )
