"""Clean a document table for language-model training and pack it into sequences.

``STAGES`` run in order. Each takes the documents that the stage before it kept and returns those it
keeps, with the same columns; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from normfence.llm import stages
from normfence.session import materialize
from normfence.sources.tables import read_table

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("exact duplicates", stages.drop_exact_copies),
    ("near duplicates", stages.drop_near_copies),
    ("benchmark passages", stages.drop_contaminated),
    ("packing", stages.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` of ``folder``; every intermediate result is a stored table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
