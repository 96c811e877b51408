"""From raw documents to training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's docs. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import stages
from ledgerline.plans.storage import publish_table, shared_dir, written_out

STAGES = [
    ("quality rules", stages.keep_good_texts),
    ("near duplicates", stages.keep_one_of_each_group),
    ("repeated passages", stages.cut_repeated_passages),
    ("source mix", stages.mix_sources),
    ("packed sequences", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the packed pieces.

    Stage results go to folders under the session's shared folder, which are
    deleted once the last stage is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *others, (_, last) = STAGES
    with ExitStack() as tables:
        for _, stage in others:
            docs = tables.enter_context(written_out(stage(spark, docs, sf_dir)))
        return publish_table(last(spark, docs, sf_dir), f"{shared_dir(spark)}/ledgerline/corpus-{uuid.uuid4().hex}")
