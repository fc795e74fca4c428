"""Tasks hold a small part of their texts at a time."""

import os
import random
import tracemalloc

import pyarrow as pa
import pytest

from biomonitor.llm import repeated_passages, token_alignment, token_store


@pytest.fixture
def task_functions(monkeypatch, spark):
    """The functions that jobs run on record batches, in the order of their calls."""
    found, frame = [], type(spark.range(0))
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, function, *rest: found.append(function) or run(df, function, *rest))
    return found


def random_texts(n_texts):
    """Texts of 1,000 random words."""
    rng = random.Random(1)
    texts = [" ".join(f"word{int(rng.expovariate(0.001))}" for _ in range(1000)) for _ in range(n_texts)]
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(range(n_texts), pa.int64()), "text": texts})


def peak_mb(function, n_texts):
    """Most memory that ``function`` takes for a batch of random texts."""
    batch = random_texts(n_texts)
    for _ in function(iter([batch.slice(0, 1)])):    # what is loaded once does not count
        pass
    tracemalloc.start()
    try:
        for _ in function(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_repeated_passages_are_sought_in_small_slices(spark, task_functions):
    repeated_passages.repeated_starts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    count, deal = task_functions
    assert peak_mb(count, 1500) < 80
    assert peak_mb(deal, 1000) < 80


def test_passages_are_shuffled_in_few_bytes_and_rows(spark, task_functions, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_SUFFIXES", 10_000)
    texts = random_texts(100).to_pylist()
    copies = [{"doc_id": row["doc_id"] + 100, "text": row["text"]} for row in texts]
    starts = repeated_passages.repeated_starts(spark.createDataFrame(texts + copies, "doc_id long, text string"))
    _, deal = task_functions
    assert sum(batch.nbytes for batch in deal(iter([random_texts(100)]))) < 10 * 100 * 981
    found = [(row.doc_id, row.starts) for row in starts.collect()]
    assert sorted(found) == [(row["doc_id"], list(range(981))) for row in copies]


def test_tokens_are_aligned_in_small_slices(spark, tokenizers, task_functions):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    token_alignment.align(docs, *(os.path.join(tokenizers, name) for name in (
        token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)))
    assert peak_mb(task_functions[0], 400) < 45


def test_token_store_has_small_blocks(spark, tokenizers, tmp_path):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('word ', 1000) AS text")
    token_store.write_store(docs, os.path.join(tokenizers, token_store.TOKENIZER_FILE), str(tmp_path / "store"))
    sizes = [row.size for row in spark.read.parquet(str(tmp_path / "store")).selectExpr("length(payload) AS size").collect()]
    assert sum(sizes) == 4 * 400 * 1001 and max(sizes) < 1_100_000
