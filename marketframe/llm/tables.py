"""Reading input tables and cutting Arrow batches of text into pieces of bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHUNK_BYTES = 2 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_bytes(file_name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb") as f:
        return f.read()


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``limit`` bytes, or one longer row.

    A batch counts rows, not bytes, so work that needs several times the size of its texts
    would otherwise depend on how long the documents happen to be.
    """
    for batch in batches:
        start = size = 0
        for row, text in enumerate(batch.column(column)):
            length = text.as_buffer().size if text.is_valid else 0
            if row > start and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if batch.num_rows > start:
            yield batch.slice(start)
