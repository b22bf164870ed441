"""Ready-to-run corpus jobs. Each takes ``(spark, folder)`` and reads whole tables of that folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normfence.llm.decontamination import contamination
from normfence.llm.exact_copies import exact_copies
from normfence.llm.language_model import score_texts
from normfence.llm.licenses import scan_licenses
from normfence.llm.packing import pack_documents
from normfence.llm.passages import repeated_passages
from normfence.llm.personal_data import KINDS, find_personal_data, fit_span_tagger
from normfence.llm.similar_texts import similar_texts
from normfence.llm.text import lower_ascii
from normfence.llm.toxicity import fit_toxicity, score_toxicity
from normfence.llm.url_filter import judge_urls, labelled_urls, train_url_model
from normfence.llm.warc import capture_index, write_archives
from normfence.session import run_folder
from normfence.sources.tables import read_table

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

LICENSE_PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2,048 words that mix sources and hold no copies."""
    return pack_documents(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group of equal texts, and the text's digest."""
    text = lower_ascii(F.coalesce("text", F.lit("")))
    copies = exact_copies(read_table(spark, folder, "documents"), extras={"text_sha256": F.sha2(text, 256)})
    return copies.withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the rule that fits its URL, and whether to allow or block it."""
    return judge_urls(read_table(spark, folder, "pages"), train_url_model(labelled_urls(spark)), URL_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words repeat benchmark passages, and from how many items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of five-word shingles and its component of texts that are 80% alike."""
    found = similar_texts(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: toxicity score, prediction at 0.7, and the offending spans; a third is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = fit_toxicity(docs, read_table(spark, folder, "labels"), ~held_out)
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "toxic_spans",
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, read them back, and list the captures by URL and time.

    Pages carry no capture time, so each counts as captured ``page_id`` seconds after 1970, starting again
    after 2^31 seconds.
    """
    path = run_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path, F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 31))))
    return capture_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 or more words that a document shares with another one, exactly or nearly."""
    return repeated_passages(read_table(spark, folder, "documents"))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind in the order of ``KINDS``, then by start."""
    rank = F.lit(list(KINDS))
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(F.array_position(rank, s["kind"]), s["start"], s["end"], s["kind"]))
    )
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and digest of the personal data that patterns find, and all spans with the tagger's."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, fit_span_tagger(docs))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_written(F.col("pattern_spans")), 256).alias("base_sha256"),
        _written(F.concat("pattern_spans", "tagged_spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: log10 probability under a byte-context model and a word model; a seventh is held out."""
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where four common licenses are named, and the labels of all licenses found."""
    found = scan_licenses(read_table(spark, folder, "documents"), LICENSE_PHRASES)
    labels = lambda *finds: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(f, lambda m: m["label"]) for f in finds]))), ",")
    starts = F.transform("phrases", lambda p: p["start"].cast("long"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "detections").alias("labels"),
        F.col("confidence").alias("score"),
        "detections",
    )
