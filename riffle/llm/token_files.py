"""Write a collection's token ids to files and read them back.

The token table holds one row per document in ascending document order: the
document's ids as directly addressable codes and the number of ids written
before it in its part. Parts follow one another in the same order, so with the
parts' totals every id has one global position. Spark's writer commits a
finished task's file once, whatever executors are lost.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.llm import addressable_codes
from riffle.llm.encoding import default_vocabulary, encoder


def write_token_table(
    docs: DataFrame,
    path: str,
    vocabulary_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
) -> None:
    """Encode every text and write its ids, followed by ``end_id``, to a new table at ``path``.

    Columns: ``doc_id``, ``part``, ``part_start`` (ids of the part before this
    document), ``n_tokens``, ``codes``. A null text counts as empty and gives
    just the end id; documents with a null or repeated id are all written, nulls
    first. An empty ``docs`` gives an empty table.
    """
    vocabulary = vocabulary_file or default_vocabulary()
    end = np.uint32(end_id).astype("<u4").tobytes()

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, start = encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            starts, counts, codes = [], [], []
            for ids in enc.encode(batch.column(1).to_pylist()):
                found = np.frombuffer(ids + end, dtype="<u4")
                starts.append(start)
                counts.append(len(found))
                codes.append(addressable_codes.encode(found))
                start += len(found)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([part] * len(counts), pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(codes, pa.binary()),
                ],
                ["doc_id", "part", "part_start", "n_tokens", "codes"],
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("h"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    (
        rows.repartitionByRange("doc_id", "h")
        .sortWithinPartitions("doc_id", "h")
        .drop("h")
        .mapInArrow(encoded, f"doc_id {id_type}, part int, part_start long, n_tokens long, codes binary")
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The token table with ``start``, each document's first global token position.

    Only the parts' totals, one row per file, are brought together.
    """
    table = spark.read.parquet(path)
    totals = table.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return table.join(bases, "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "codes"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` from the stored codes, for checks of the files.

    ``n_tokens`` is the number of ids decoded; ``ids_crc32`` the unsigned crc32
    of the ids as little-endian unsigned 32-bit integers.
    """

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums = [], []
            for codes in batch.column(2):
                ids = addressable_codes.decode(codes.as_py())
                counts.append(len(ids))
                sums.append(zlib.crc32(ids.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    id_type = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "codes").mapInArrow(
        checked, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    )
