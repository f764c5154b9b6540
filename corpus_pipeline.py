"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame, which is written before
the next stage reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpwise.llm.language_id import identify_document_languages
from erpwise.llm.line_dedup import drop_boilerplate_lines
from erpwise.llm.minhash_dedup import near_duplicates
from erpwise.llm.mixing import mix_documents
from erpwise.llm.packing import pack_documents
from erpwise.llm.storage import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is known; texts without letters and in no known language go."""
    return identify_document_languages(docs).filter("kept").select("row.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_boilerplate_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    dropped = stored(near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in their target proportions; some are left out and some come twice."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near duplicates", without_near_duplicates),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
