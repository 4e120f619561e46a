"""From raw documents to packed training sequences, in five stages that are written and read again in between.

    python corpus_pipeline.py FOLDER

FOLDER holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, functions as F

from webmetrics.llm.decontamination import find_benchmark_items
from webmetrics.llm.lines import drop_repeated_lines
from webmetrics.llm.near_duplicates import near_duplicates
from webmetrics.llm.packing import pack_documents
from webmetrics.llm.toxicity import THRESHOLD, score_toxicity
from webmetrics.storage import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic. A null or empty text stays."""
    scored = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), keep=docs.columns)
    return scored.where(F.col(scored.columns[-1]) < THRESHOLD).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages of lines that an earlier one has, unless that leaves them without text."""
    shortened = drop_repeated_lines(docs)
    is_left = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return shortened.where((F.col(shortened.columns[-1]) == 0) | is_left).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates. Rows with a null id stay."""
    others = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question. A null or empty text stays."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024. A null or empty text is its end token alone."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``. Each writes its result under the shared checkpoint folder."""
    written, docs = work_dir(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, folder)
        result.write.parquet(f"{written}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{written}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus").getOrCreate(), sys.argv[1]).show()
