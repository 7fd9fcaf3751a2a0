"""Small helpers shared by the text operators: columns made in Arrow batches, text identity."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchyard.llm.words import BLOCK_BYTES, text_blocks


def text_key(text: Column) -> Column:
    """128-bit identity of a text; a null text counts as the empty one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` less any column named as one of ``names``, in any case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_block_columns(df: DataFrame, text: str, added: Sequence[T.StructField],
                      compute: Callable[..., Sequence[pa.Array]], also: Sequence[str] = (),
                      block_bytes: int = 4 * BLOCK_BYTES) -> DataFrame:
    """``df`` with the columns ``added``, which ``compute`` makes from blocks of column ``text``
    and of the columns ``also``.

    Rows stay where they are (no shuffle). Blocks hold ``block_bytes`` of text or one long text, so a
    task's memory does not follow the size of a partition. Columns of the same names are
    replaced."""
    read = {text.lower(), *(n.lower() for n in also)}
    kept = without(df, [f.name for f in added if f.name.lower() not in read])
    replaced = {f.name.lower() for f in added}
    fields = [f for f in kept.schema.fields if f.name.lower() not in replaced]
    names = [f.name for f in fields]
    every = names + [f.name for f in added]

    def run(batches):
        for batch in batches:
            for first, texts in text_blocks(batch.column(text), block_bytes):
                rows = batch.slice(first, len(texts))
                made = compute(texts, *[rows.column(n) for n in also])
                yield pa.RecordBatch.from_arrays([rows.column(n) for n in names] + list(made), every)

    return kept.mapInArrow(run, T.StructType([*fields, *added]))
