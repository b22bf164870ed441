"""Code length of texts under prediction by partial matching, trained on a corpus of any size.

The model is a trie of byte contexts with PPM escapes and symbol exclusion. It is never in one place:
texts are grouped into blocks, every block sends its distinct byte sequences and words to the tasks
that own them, and gets their probabilities and counts back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.llm.shingles import mixed, utf8, word_hashes
from normfence.session import materialize

CONTEXT = 5  # bytes of the longest context; a context byte and its symbol fit one 64-bit number
_SLICE_BYTES = 2_000_000
_END = np.uint64(0x5BD1E9955BD1E995)  # stands for the end of a text among word hashes
_BYTE = np.uint64(8)
_TRIPLE = np.uint64(0xFFFFFF)

# keys, counts of (context, symbol) pairs; contexts, their totals and numbers of symbols
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def byte_grams(texts: list[bytes]) -> np.ndarray:
    """Each byte of each text, and a closing zero byte, with the ``CONTEXT`` bytes before it."""
    pad = b"\0" * CONTEXT
    data = np.frombuffer(pad + b"".join(t + pad for t in texts), np.uint8)
    count = max(0, len(data) - CONTEXT)
    grams = np.zeros(count, np.uint64)
    for k in range(CONTEXT + 1):
        grams = (grams << _BYTE) | data[k : k + count]
    sizes = np.array([(len(t) + 1, CONTEXT - 1) for t in texts], np.int64).ravel()
    return grams[np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)]


def make_level(pairs: np.ndarray, counts: np.ndarray) -> Level:
    """One order of the trie from ``context * 256 + symbol`` numbers, which may repeat."""
    keys, place = np.unique(pairs[counts > 0], return_inverse=True)
    sums = np.bincount(place, counts[counts > 0], len(keys))
    contexts, first = np.unique(keys >> _BYTE, return_index=True)
    totals = np.add.reduceat(sums, first) if len(keys) else sums
    return keys, sums, contexts, totals, np.diff(np.append(first, len(keys))).astype(float)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0.0)


def log_probabilities(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of each gram's last byte after its context; ``levels`` by context length.

    The longest known context predicts first. If it has not seen the symbol, the model escapes to the
    next shorter one, which leaves out all symbols of the longer one. Escapes weigh as much as the
    number of different symbols seen. Probabilities of all 256 bytes after a context sum to 1.
    """
    result = np.zeros(len(grams))
    waiting = np.ones(len(grams), bool)
    lost_total, lost_symbols = np.zeros(len(grams)), np.zeros(len(grams))
    for order in range(len(levels) - 1, -1, -1):
        keys, counts, contexts, totals, symbols = levels[order]
        pairs = grams & np.uint64((1 << 8 * (order + 1)) - 1)
        own, seen = pairs >> _BYTE, _look_up(keys, counts, pairs)
        left = _look_up(contexts, symbols, own) - lost_symbols
        total = _look_up(contexts, totals, own) - lost_total + left
        found = waiting & (seen > 0)
        result[found] += np.log10(seen[found] / total[found])
        waiting &= ~found
        escaped = waiting & (total > 0)
        # every symbol seen: no escape is possible, and none is waiting
        result[escaped] += np.log10(left[escaped] / total[escaped])
        lost_symbols = left + lost_symbols
        if order:
            shorter = _look_up(levels[order - 1][0], levels[order - 1][1], keys & np.uint64((1 << 8 * order) - 1))
            covered = np.add.reduceat(shorter, np.searchsorted(keys, contexts << _BYTE)) if len(keys) else shorter
            lost_total = _look_up(contexts, covered, own)
    result[waiting] -= np.log10(256 - lost_symbols[waiting])
    return result


def _slices(texts: list[bytes]) -> Iterator[slice]:
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= _SLICE_BYTES or k == len(texts) - 1:
            yield slice(first, k + 1)
            first, size = k + 1, 0


def _words(text: bytes) -> np.ndarray:
    return np.append(word_hashes(text), _END)


def _counted(texts: list[bytes], trained: np.ndarray, cut) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values that ``cut`` finds in the texts, sorted, and their counts in training texts."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint32)]
    for part in _slices(texts):
        for kind in (True, False):
            chosen = [t for t, k in zip(texts[part], trained[part]) if k == kind]
            if chosen:
                found, times = np.unique(cut(chosen), return_counts=True)
                keys.append(found)
                counts.append((times * kind).astype(np.uint32))
    # A block's keys are the largest thing a task holds, so each step lets go of the one before.
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    del order
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts.astype(np.int64)


def _all_words(texts: list[bytes]) -> np.ndarray:
    return np.concatenate([_words(t) for t in texts])


_CUTS = (_all_words, byte_grams)


def dealt(kind: int, keys: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``keys`` grouped by owner, and where each owner's positions begin and end.

    All contexts that end in the same three bytes have one owner. Two bytes would leave a fiftieth of
    any corpus to the owner of a frequent word ending.
    """
    owner = mixed((keys >> _BYTE) & _TRIPLE if kind else keys) % np.uint64(owners)
    return np.argsort(owner, kind="stable"), np.append(0, np.cumsum(np.bincount(owner.astype(np.int64), minlength=owners)))


def _blocks(docs: DataFrame, training: Column, block_bytes: int) -> DataFrame:
    """Rows of many texts each: ``block, doc_ids, trained, texts``, with counts of three-byte runs."""

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            ids, trained, texts = (list(column) for column in zip(*held))
            runs, counts = _counted(texts, trained, lambda known: byte_grams(known) & _TRIPLE)
            used = counts > 0
            values = [[number], [ids], [trained], [texts], [runs[used].view(np.int64)], [counts[used]]]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.binary()), *[pa.list_(pa.int64())] * 2]
            names = ["block", "doc_ids", "trained", "texts", "runs", "run_counts"]
            return pa.record_batch([pa.array(v, k) for v, k in zip(values, kinds)], names=names)

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                held.append((row[0], row[1], row[2].lower()))
                size += len(row[2])
                if size >= block_bytes:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)), utf8(F.col("text")))
    schema = "block long, doc_ids array<long>, trained array<boolean>, texts array<binary>, runs array<long>, run_counts array<long>"
    return materialize(rows.mapInArrow(gather, schema), "text-blocks", rows_together=1)


def score_texts(
    docs: DataFrame, training: Column, block_bytes: int = 10_000_000, owner_bytes: int = 24_000_000
) -> DataFrame:
    """Score whole texts (``doc_id``, ``text``) by a model learnt from the rows that ``training`` marks.

    Texts are bytes with A-Z lower-cased. Returns per row ``doc_id``, ``n_tokens`` (words between ASCII
    white space, and one end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability under word frequencies with add-one smoothing) and ``score`` (log10 probability
    under the byte model, end of text included). A null text counts as empty. Without training rows
    all bytes are equally likely. Repeated rows are learnt and scored as often as they occur.
    """
    blocks = _blocks(docs, training, block_bytes)
    total = blocks.agg(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t)))).first()[0]
    owners = max(1, -(-(total or 0) // owner_bytes))

    entries = blocks.select(F.explode(F.arrays_zip("runs", "run_counts")).alias("e")).groupBy("e.runs")
    # Text has some ten thousand different runs in one language, and a few million in all of UTF-8.
    run_rows = entries.agg(F.sum("e.run_counts").alias("times")).toArrow()
    runs, times = run_rows.column(0).to_numpy().astype(np.uint64), run_rows.column(1).to_numpy()
    lower = [make_level(runs & np.uint64((1 << 8 * (k + 1)) - 1), times) for k in range(3)]

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for kind, cut in enumerate(_CUTS):
                    keys, counts = _counted(row["texts"], row["trained"], cut)
                    order, ends = dealt(kind, keys, owners)
                    keys, counts = keys[order], counts[order].astype(np.uint32)
                    mine = [slice(*ends[k : k + 2]) for k in range(owners)]
                    columns = [
                        pa.array([row["block"]] * owners),
                        pa.array([kind] * owners, pa.int32()),
                        pa.array(range(owners), pa.int32()),
                        pa.array([keys[m].tobytes() for m in mine], pa.binary()),
                        pa.array([counts[m].tobytes() for m in mine], pa.binary()),
                    ]
                    yield pa.record_batch(columns, names=["block", "kind", "owner", "keys", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        kind = asked.column("kind")[0].as_py()
        sent = [np.frombuffer(k.as_py(), np.uint64) for k in asked.column("keys")]
        keys, place = np.unique(np.concatenate(sent), return_inverse=True)
        counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in asked.column("counts")])
        counts = np.bincount(place, counts, len(keys))
        values = counts
        if kind:
            levels = [make_level(keys & np.uint64((1 << 8 * (k + 1)) - 1), counts) for k in range(3, CONTEXT + 1)]
            values = log_probabilities(keys, lower + levels).astype(np.float32)
        parts = np.split(values[place], np.cumsum([len(k) for k in sent])[:-1])
        columns = [
            asked.column("block"),
            asked.column("kind"),
            asked.column("owner"),
            pa.array([p.tobytes() for p in parts], pa.binary()),
            pa.array([int(counts.sum())] * len(parts), pa.int64()),
            pa.array([int((counts > 0).sum())] * len(parts), pa.int64()),
        ]
        return pa.table(columns, names=["block", "kind", "owner", "values", "tokens", "distinct"])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        [row], told = block.to_pylist(), answers.to_pylist()
        texts = row["texts"]
        known = []
        for kind, cut in enumerate(_CUTS):
            keys, _ = _counted(texts, row["trained"], cut)
            (order, ends), values = dealt(kind, keys, owners), np.zeros(len(keys))
            for part in told:
                if part["kind"] == kind:
                    mine = order[slice(*ends[part["owner"] : part["owner"] + 2])]
                    values[mine] = np.frombuffer(part["values"], np.float32 if kind else np.float64)
            known.append((keys, values))
        tokens = sum(part["tokens"] for part in told if not part["kind"])
        distinct = sum(part["distinct"] for part in told if not part["kind"])
        n_tokens, n_known, base, scores = [], [], [], []
        for text in texts:
            counts = _look_up(*known[0], _words(text))
            n_tokens.append(len(counts))
            n_known.append(int((counts > 0).sum()))
            base.append(float((np.log10(counts + 1) - np.log10(tokens + distinct + 1)).sum()))
        for part in _slices(texts):
            ends = np.cumsum([len(t) + 1 for t in texts[part]])
            found = _look_up(*known[1], byte_grams(texts[part]))
            scores += np.add.reduceat(found, np.append(0, ends[:-1])).tolist()
        columns = [row["doc_ids"], n_tokens, n_known, [tokens] * len(texts), base, scores]
        kinds = [*[pa.int64()] * 4, *[pa.float64()] * 2]
        names = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    asked = blocks.select("block", "trained", "texts").mapInArrow(
        ask, "block long, kind int, owner int, keys binary, counts binary"
    )
    answers = asked.groupBy("kind", "owner").applyInArrow(
        answer, "block long, kind int, owner int, values binary, tokens long, distinct long"
    )
    return (
        blocks.select("block", "doc_ids", "trained", "texts")
        .groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
