"""Find the words that make up much of a collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biomonitor.llm.common import slices
from biomonitor.llm.windows import WordCodes
from biomonitor.session import materialize

COMMON_SHARE = 0.0002        # at most 5,000 words are this common


def common_words(docs: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of words of all texts, and the hashes of common words, in
    order, with their shares. A word that common overall is so in some run of
    texts, so each task reports only those."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in slices(batches, "text"):
            # Hashed text by text, so that the words of only one are held at a time.
            words = np.concatenate([codes.codes((text or "").encode().split()) for text in batch["text"].to_pylist()])
            names, counts = np.unique(words, return_counts=True)
            common = counts >= COMMON_SHARE * len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *names[common].view(np.int64).tolist()], pa.int64()),
                 pa.array([len(words), *counts[common].tolist()], pa.int64())], ["word", "n"])

    counted = materialize(docs.select("text").mapInArrow(count, "word long, n long")
                          .groupBy("word").agg(F.sum("n").alias("n")), "common-words")
    total = counted.where("word IS NULL").first()
    total = total["n"] if total else 0
    common = counted.where(F.col("word").isNotNull() & (F.col("n") >= COMMON_SHARE * total)).toArrow()
    names = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(names)
    return total, names[order], common["n"].to_numpy()[order] / max(total, 1)
