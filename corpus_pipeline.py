"""Pipeline that turns raw documents into packed training sequences.

spark-submit --py-files closebell.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebell.llm import stages
from closebell.session import job_session
from closebell.sources.workspace import materialize_and_clean_up

STAGES = [
    ("language_id", stages.keep_clear_languages),
    ("near_dedup", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("mixing", stages.mix_to_targets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir``, so losing an
    executor recomputes at most part of one stage. Only the final output is retained.
    """

    def apply_stages() -> DataFrame:
        docs = stages.read_table(spark, sf_dir, "documents")
        for _, stage in STAGES:
            docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
        return docs

    return materialize_and_clean_up(apply_stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack documents."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(job_session(), arguments.data).write.parquet(arguments.output)
