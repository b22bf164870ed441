"""Web archives: WARC records with revisits for repeated payloads, and a globally ordered capture index."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normfence.llm.text import lower_ascii, mark_members, membership_filter
from normfence.session import materialize

# Every WARC record ends with two line breaks, so they can serve as the separator of text rows.
_RECORD_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, archive string, position long"
)


def base32_sha1(data: Column) -> Column:
    """Upper-case base-32 SHA-1 digest: each five hex digits are four base-32 digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels in reverse order, then the rest, in lower case."""
    plain = F.regexp_replace(lower_ascii(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\.)?", "")
    host = F.regexp_extract(plain, r"^[^/?#:]*", 0)
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substring(plain, F.length(host) + 1, F.length(plain))
    )


def write_archives(pages: DataFrame, path: str, captured_at: Column, min_revisit_bytes: int = 0, records_per_file: int = 2000) -> None:
    """Write a WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``.

    Of payloads that are equal and have ``min_revisit_bytes`` or more, the one with the largest
    ``page_id`` is written in full and the others as revisits of it. A null ``html`` is an empty
    payload and a null ``url`` an empty one; rows repeating the largest ``page_id`` of a payload are all
    written in full. Files are plain WARC 1.1 of at most ``records_per_file`` records.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload.cast("binary")).alias("payload_digest"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
    )
    typed = _typed_records(records, min_revisit_bytes)
    revisit = F.col("first_id").isNotNull()
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", _record_id(F.col("page_id"))),
        header("WARC-Date", F.coalesce("captured_at", F.lit("1970-01-01T00:00:00Z"))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(
            revisit,
            F.concat(header("WARC-Refers-To", _record_id(F.col("first_id"))), header("WARC-Profile", F.lit(_REVISIT_PROFILE))),
        ).otherwise(""),
        header("X-Payload-Length", F.col("payload_bytes")),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
        block,
    )
    typed.select(record.alias("value")).write.option("lineSep", _RECORD_END).option(
        "maxRecordsPerFile", records_per_file
    ).text(path)


def _typed_records(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """``records`` with ``first_id``, the page that holds the payload of a revisit; null for responses.

    Revisits are found without payloads. All other records are told apart from them by a filter of fixed
    size, and only what it cannot settle is joined, so hardly any payload crosses the network.
    """
    narrow = materialize(records.drop("payload"), "page-digests")
    firsts = (
        narrow.where(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("captures"))
        .where("captures > 1 and first_id is not null")
        .select("payload_digest", "first_id")
    )
    found = narrow.join(firsts, "payload_digest").where(~F.col("page_id").eqNullSafe(F.col("first_id")))
    revisits = materialize(found, "revisits")
    key = F.xxhash64(F.coalesce(F.col("page_id").cast("string"), F.lit("none")), "payload_digest")
    marked = mark_members(records, membership_filter(revisits, key), key, "may_revisit")
    known = revisits.select(key.alias("revisit_key"), F.col("payload_digest").alias("revisit_digest")).distinct()
    unsettled = marked.where("may_revisit").join(
        known, (key == F.col("revisit_key")) & (F.col("payload_digest") == F.col("revisit_digest")), "left_anti"
    )
    return marked.where("not may_revisit").unionByName(unsettled).drop("may_revisit").unionByName(revisits, allowMissingColumns=True)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and content of each record of an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        yield at, fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size + len(_RECORD_END)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path of the tree."""
    width = max(1, len(runs))
    at = [0] * width
    head = lambda k: (0, runs[k][at[k]]) if k < len(runs) and at[k] < len(runs[k]) else (1, ())
    tree = [-1] * width  # tree[0]: the run with the smallest head; inner nodes: the loser there
    for run in range(width):
        winner, node = run, (run + width) // 2
        while node and tree[node] != -1:
            if head(tree[node]) < head(winner):
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[node] = winner
    while not head(tree[0])[0]:
        winner = tree[0]
        yield runs[winner][at[winner]]
        at[winner] += 1
        node = (winner + width) // 2
        while node:
            if head(tree[node]) < head(winner):
                tree[node], winner = winner, tree[node]
            node //= 2
        tree[0] = winner


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """Read archives back into one row per capture, ordered by URL key, time and page id.

    Each archive gives one sorted run. Ranges of the key space go to tasks, and each task merges the
    pieces of all runs that fall into its range, so the partitions in turn are the global order. The
    range key includes time and page, so captures of one URL can spread over several tasks. Digests of
    full records are computed from the content that was read.
    """
    columns = CAPTURE_SCHEMA.replace(",", "").split()[::2]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from base64 import b32encode
        from hashlib import sha1

        page = lambda record_id: None if record_id[10:-1] == "none" else int(record_id[10:-1])
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                run = []
                for position, fields, content in parse_records(data.as_py()):
                    payload = content.split(b"\r\n\r\n", 1)[1]
                    full = fields["WARC-Type"] == "response"
                    digest = b32encode(sha1(payload).digest()).decode() if full else fields["WARC-Payload-Digest"][5:]
                    size = len(payload) if full else int(fields["X-Payload-Length"])
                    origin = None if full else page(fields["WARC-Refers-To"])
                    url, when, own = fields["WARC-Target-URI"], fields["WARC-Date"], page(fields["WARC-Record-ID"])
                    run.append((url, when, own, fields["WARC-Type"], origin, digest, size, name, position))
                yield _batch(run, columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    captures = files.mapInArrow(read, CAPTURE_SCHEMA).withColumn("url_key", url_key(F.col("url_key")))
    order = ["url_key", "captured_at", "page_id"]

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))]
        runs = [list(run) for _, run in groupby(rows, key=itemgetter(7))]
        key = lambda row: (row[0], row[1], row[2] is not None, row[2] or 0, row[7], row[8])
        merged = [row for _, row in merge_runs([[(key(row), row) for row in run] for run in runs])]
        for start in range(0, len(merged), 10_000):
            yield _batch(merged[start : start + 10_000], columns)

    ranged = captures.repartitionByRange(*order).sortWithinPartitions("archive", *order, "position")
    return ranged.mapInArrow(merge, CAPTURE_SCHEMA)


def _batch(rows: list[tuple], columns: list[str]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "position": pa.int64()}
    arrays = [pa.array([row[k] for row in rows], kinds.get(name, pa.string())) for k, name in enumerate(columns)]
    return pa.record_batch(arrays, names=columns)
