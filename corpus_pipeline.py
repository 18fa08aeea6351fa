"""Prepares the ``documents`` table for language-model training, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps, with the
columns of ``documents``; the last one returns the packed token sequences.  What a stage
returns is written before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm.decontamination import drop_contaminated
from quire.llm.divergence import keep_good_documents
from quire.llm.packing import pack_corpus
from quire.llm.resampling import keep_sampled_documents
from quire.llm.simhash import keep_first_of_each_group
from quire.session import scratch_path

STAGES = [
    ("quality rules", keep_good_documents),
    ("quality classifier", keep_sampled_documents),
    ("near duplicates", keep_first_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
