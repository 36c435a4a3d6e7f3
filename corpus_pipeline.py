"""From raw documents to token ids: the stages that turn a crawl into training data.

``run`` applies the stages to the ``documents`` table of a folder. Each stage gets what the
one before kept, as a table in the session's shared work folder, so that a lost executor
costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm import bpe, decontaminate, language, line_dedup, minhash
from presswork.llm.columns import set_aside
from presswork.session import cut_lineage

#: Mean probability below which no language is taken as known.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that are like none of the labelled languages.

    Where no document has a label, or there is no column ``lang``, all documents with a letter stay.
    """
    model = language.train_language_model(docs) if "lang" in docs.columns else None
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    held, back = set_aside(docs, "text")
    rejected = (F.col("lang_pred") == "und") | (F.col("score") < LEAST_SCORE)
    return back(language.identify_language(held, model).where(~rejected))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes.

    A column ``n_chars`` gets the new length.
    """
    held, back = set_aside(docs, "doc_id", "text")
    short = line_dedup.remove_repeated_passages(held)
    left = back(short.where(F.isnull("removed") | F.col("text").rlike(r"\S")))
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.drop_near_duplicates(docs)


def drop_test_sets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit integers) and the text they decode to."""
    return bpe.encode_and_decode(docs, bpe.default_tokenizer(), keep=["doc_id", "source"], packed=True).withColumn(
        "n_tokens", F.expr("octet_length(ids) div 4")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("repeated passages", cut_repeated_passages),
    ("near duplicates", keep_one_of_each_group),
    ("test sets", drop_test_sets),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage but the last is written and read again."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, source_dir), "corpus")
    return STAGES[-1][1](spark, docs, source_dir)
