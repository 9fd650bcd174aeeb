"""From raw documents to token ids for training, in five stages.

1. Junk goes, by text statistics.
2. Of texts that are equal apart from white space, one stays.
3. Of near copies, one of each group stays.
4. Sources are mixed: large ones give a smaller share of their documents, small ones
   are repeated, and the total number of words stays about the same.
5. What is left is cut into vocabulary pieces.

Every stage writes its result as a table that the next one reads, so a lost executor
never costs more than the stage it was working on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.exact import drop_exact_copies
from riskloom.llm.mixing import mix_documents, tempered_weights
from riskloom.llm.near import drop_near_copies
from riskloom.llm.pieces import encode_pieces, model_file
from riskloom.llm.quality import drop_junk
from riskloom.session import table, work_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learned from the ``labels`` table."""
    return drop_junk(docs, table(spark, data_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80 % shared five-word shingles."""
    return drop_near_copies(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs, tempered_weights)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, with the next best segmentations."""
    return encode_pieces(docs, model_file())


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed_by_source),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
