"""Prepares a document corpus for training, stage by stage.

Each stage reads all documents that the stage before it kept. Between stages the documents are written to the shared
folder of the cluster, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.llm.contamination import keep_uncontaminated
from cardledger.llm.mixing import mix_documents
from cardledger.llm.quality import keep_good_documents
from cardledger.llm.repeated_lines import keep_first_lines
from cardledger.llm.shingle_join import keep_one_of_each
from cardledger.sources.feed import read_input
from cardledger.sources.workspace import new_run_dir

STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", keep_first_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", keep_uncontaminated),
    ("source mix", mix_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents under `root` after all stages, with `epochs`, the number of times to read each."""
    docs, folder = read_input(spark, root, "documents"), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
