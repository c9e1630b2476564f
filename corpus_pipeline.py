"""From raw documents to token counts: toxic texts out, near copies out, sources mixed, text encoded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.mixing import mix_sources, take_copies
from marketframe.llm.ngram_join import similar_documents
from marketframe.llm.pieces import piece_digests
from marketframe.llm.tables import load, tokenizer_bytes
from marketframe.llm.toxicity import REJECTED, fit_corpus, score_documents
from marketframe.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the rejection score."""
    scores = score_documents(docs, fit_corpus(spark, sf_dir)).filter(F.col("score") >= REJECTED)
    return docs.join(scores.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    copies = similar_documents(docs).filter(F.col("component_id") != F.col("doc_id"))
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_copies(docs, mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece counts and digests of the mixed documents."""
    return piece_digests(docs, tokenizer_bytes("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("source_mix", mix),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each to what the one before has written."""
    docs, folder = load(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
