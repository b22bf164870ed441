"""Stages of the corpus pipeline: each keeps or packs the documents it is given.

Every stage takes ``(spark, docs, folder)``. The filtering ones return rows of ``docs`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normfence.llm.decontamination import contamination
from normfence.llm.exact_copies import exact_copies
from normfence.llm.packing import pack_documents
from normfence.llm.similar_texts import similar_texts
from normfence.llm.text import row_key
from normfence.llm.toxicity import fit_toxicity, score_toxicity
from normfence.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("kept_row_key", row_key(F.col("doc_id"), F.col("text")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity is 0.7 or more, by a tagger trained on ``labels``."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"), F.lit(True))
    # Other names for the other columns, as they may clash with those that scoring adds.
    names = {c: c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    clean = score_toxicity(docs.withColumnsRenamed(names), model).where("toxicity < 0.7")
    return clean.select(*[F.col(new).alias(c) for c, new in names.items()])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the largest id, of each group of equal texts.

    Rows that repeat both id and text are one document and leave one row.
    """
    copies = exact_copies(docs, extras={"kept_row_key": row_key(F.col("doc_id"), F.col("text"))})
    kept = copies.where("kept").select("kept_row_key")
    single = _keyed(docs).dropDuplicates(["kept_row_key"])
    return single.join(kept, "kept_row_key", "left_semi").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of texts that are 80% alike.

    Rows without an id are kept. Of rows that share an id, only those whose own text is a near copy go.
    """
    found = similar_texts(docs)
    dropped = found.where("id <> component_id").select(F.col("id").alias("near_id"), F.col("text_hash").alias("near_hash"))
    same = (F.col("doc_id") == F.col("near_id")) & (F.xxhash64("text") == F.col("near_hash"))
    return docs.join(dropped.distinct(), same, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats passages of ``benchmark``."""
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    dropped = found.where("contaminated").select(F.col("row_key").alias("kept_row_key")).distinct()
    return _keyed(docs).join(dropped, "kept_row_key", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(docs)
