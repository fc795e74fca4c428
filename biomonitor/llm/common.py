"""Helpers shared by the text jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space and the five ASCII control
# spaces (tab to carriage return); other Unicode spaces belong to words.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row."""
    return F.transform(F.array(value), body)[0]


def text_bytes(df: DataFrame, column: str = "text") -> int:
    """Total size of a text column in bytes, to size partitions by."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``limit`` bytes of
    ``column`` (one longer value still makes a slice of its own)."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total + size > limit and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


@contextmanager
def settings(spark: SparkSession, values: dict[str, int]) -> Iterator[None]:
    """Session settings for the jobs that run inside."""
    usual = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
