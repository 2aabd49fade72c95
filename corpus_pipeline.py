"""Cleans a table of documents and encodes it: the stages of a corpus run, in order.

Each stage takes (spark, docs, folder) and returns the rows it keeps. Its result is written as
Parquet and read again as the next stage's input, so a failure costs one stage at most. The result
before that is removed then.
"""

from pyspark.sql import DataFrame, SparkSession

from jobtide.llm import decontaminate, language, lines, pieces, simhash
from jobtide.sources.workspace import new_workspace, remove

STAGES = [
    ("language", language.keep_known_languages),
    ("boilerplate lines", lines.drop_boilerplate),
    ("near duplicates", simhash.keep_one_of_each),
    ("benchmark passages", decontaminate.drop_contaminated),
    ("token ids", pieces.add_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    workspace = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{workspace}/{number}")
        docs = spark.read.parquet(f"{workspace}/{number}")
        if number:
            remove(spark, f"{workspace}/{number - 1}")
    return docs
