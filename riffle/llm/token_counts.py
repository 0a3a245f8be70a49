"""Token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.encoding import default_vocabulary, encode_in_chunks, encoder

#: Texts above this many characters are encoded chunk by chunk.
HUGE = 65_536


def count_tokens(
    docs: DataFrame,
    vocabulary_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    huge: int = HUGE,
) -> DataFrame:
    """``(<id_col>, n_bytes, n_tokens)`` for every row of ``docs``.

    The count is the one the ``tokenizers`` library gives for the whole text,
    without added begin or end tokens. A null text counts as empty, an empty one
    has 0 tokens; repeated rows are counted each; other columns are not read.
    ``vocabulary_file`` must be readable on every executor. There is no shuffle.
    """
    path = vocabulary_file or default_vocabulary()

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            n = [0] * len(texts)
            short = [i for i, t in enumerate(texts) if len(t) <= huge]
            for i, ids in zip(short, enc.encode(texts[i] for i in short), strict=True):
                n[i] = len(ids) // 4
            for i, t in enumerate(texts):
                if len(t) > huge:
                    n[i] = sum(len(ids) for ids in encode_in_chunks(enc, t, huge)) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    id_type = kept.schema["id"].dataType.simpleString()
    counted = kept.mapInArrow(counts, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
