"""Toxic spans tagged by a linear-chain conditional random field, and document scores from its marginals."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normfence.llm.text import row_key
from normfence.session import materialize

_WORD = re.compile(r"[^\W\d_]+")
_SEQUENCE = 64
_BATCH_WORDS = 500_000
_FIT_ROWS = 4096


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    found = _WORD.findall(text or "")
    return " ".join(found).lower().split(" ") if found else []


def marginals(odds: np.ndarray, held: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over the rows of ``odds`` (log-odds of the toxic tag per token).

    ``held`` marks real tokens (a prefix of each row), ``steps`` holds transition weights. Returns the
    probability of the toxic tag per token, and the expected number of each transition.
    """
    (stay, rise), (fall, keep) = np.exp(steps - steps.max())
    # With two tags, each message is one number: the weight of the toxic tag relative to the clean one.
    emit = np.exp(np.clip(odds.T, -50, 50))
    real = held.T
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[0] = emit[0]
    for t in range(1, len(emit)):
        ahead[t] = emit[t] * (rise + ahead[t - 1] * keep) / (stay + ahead[t - 1] * fall)
    for t in range(len(emit) - 2, -1, -1):
        after = emit[t + 1] * back[t + 1]
        back[t] = np.where(real[t + 1], (fall + keep * after) / (stay + rise * after), 1.0)
    toxic = ahead * back
    before, after = ahead[:-1][real[1:]], (emit * back)[1:][real[1:]]
    pairs = np.stack([np.full(len(before), stay), rise * after, fall * before, keep * before * after])
    return (toxic / (1 + toxic)).T, (pairs / pairs.sum(0)).sum(1).reshape(2, 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights and transitions of the tagger, and the weights that turn its marginals into a score."""

    weights: dict[str, float]
    steps: np.ndarray
    calibration: np.ndarray

    def tag(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Per text, the probability that each of its words is toxic."""
        rare = self.weights.get("", 0.0)
        return _tag([np.fromiter((self.weights.get(w, rare) for w in words), float, len(words)) for words in texts], self.steps)

    def score(self, tags: list[np.ndarray]) -> np.ndarray:
        """Per text, the probability that it is toxic."""
        return 1 / (1 + np.exp(-(_evidence(tags) @ self.calibration)))


def _as_rows(values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Texts cut into rows of one sequence each, a mask of filled places, and the place of each value."""
    sizes = np.array([len(v) for v in values], dtype=np.int64)
    rows = -(-sizes // _SEQUENCE)
    first = np.repeat(np.cumsum(rows) - rows, sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = (first + place // _SEQUENCE, place % _SEQUENCE)
    table, held = np.zeros((rows.sum(), _SEQUENCE)), np.zeros((rows.sum(), _SEQUENCE), bool)
    if len(place):
        table[at], held[at] = np.concatenate(values), True
    return table, held, at


def _tag(odds: list[np.ndarray], steps: np.ndarray) -> list[np.ndarray]:
    """Per text, the probability that each token is toxic, from the log-odds of its tokens."""
    table, held, at = _as_rows(odds)
    found = marginals(table, held, steps)[0][at] if len(table) else np.zeros(0)
    return np.split(found, np.cumsum([len(o) for o in odds])[:-1]) if odds else []


def _evidence(tags: list[np.ndarray]) -> np.ndarray:
    total = np.array([t.sum() for t in tags])
    words = np.array([len(t) for t in tags])
    return np.column_stack([np.ones(len(tags)), np.log(total / (words + 20) + 1e-3) + 5, np.log1p(total)])


def train_tagger(texts: list[str], labels: list[int], rounds: int = 80, least_texts: int = 5) -> ToxicityModel:
    """Fit the tagger on labelled texts.

    Words far more frequent in toxic texts than in others are the labelled toxic tokens of the
    toxic texts; every other token is labelled clean. With one class only, every score is 0.
    """
    toxic = np.array(labels, dtype=bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel({}, np.zeros((2, 2)), np.array([-50.0, 0.0, 0.0]))
    # Texts are held as word numbers, and the passes below go through them in blocks, to save memory.
    numbers: dict[str, int] = {}
    texts = [np.array([numbers.setdefault(w, len(numbers)) for w in words_of(t)], np.int32) for t in texts]
    seen = np.zeros((2, len(numbers)))
    for found, label in zip(texts, toxic):
        seen[int(label), np.unique(found)] += 1
    share = (seen + 0.5) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 1)
    marked = (seen[1] >= max(least_texts, 0.01 * toxic.sum())) & (share[1] > 4 * share[0])
    known = np.flatnonzero(seen.sum(0) >= least_texts)
    weight_at = np.zeros(len(numbers), np.int32)  # all rare words share the first weight
    weight_at[known] = np.arange(1, len(known) + 1)

    table, held, at = _as_rows([weight_at[found] for found in texts])
    ids, tags = table.astype(np.int32), np.zeros(table.shape, np.int8)
    tags[at] = np.concatenate([marked[found] & label for found, label in zip(texts, toxic)])
    del table, at
    both = held[:, 1:]
    real = np.bincount(2 * tags[:, :-1][both] + tags[:, 1:][both], minlength=4).reshape(2, 2)

    count = lambda rows, values=None: np.bincount(ids[rows][held[rows]], values, minlength=len(known) + 1)
    times, hits = count(slice(None)), count(slice(None), tags[held])
    weights = np.log((hits + 0.02) / (times - hits + 1))
    steps = np.zeros((2, 2))
    for _ in range(rounds):
        expected, spread, pairs = np.zeros(len(weights)), np.zeros(len(weights)), np.zeros((2, 2))
        for start in range(0, len(ids), _FIT_ROWS):
            rows = slice(start, start + _FIT_ROWS)
            found, moves = marginals(weights[ids[rows]], held[rows], steps)
            found = found[held[rows]]
            expected += count(rows, found)
            spread += count(rows, found * (1 - found))
            pairs += moves
        weights += 0.5 * np.clip((hits - expected - 0.01 * weights) / (spread + 0.1), -1, 1)
        steps += 0.5 * np.clip(np.log((real + 1) / (pairs + 1)), -1, 1)
        steps -= steps.mean()

    words = list(numbers)
    weight_of = dict(zip(["", *(words[k] for k in known)], weights.tolist()))  # the empty word stands for all rare ones
    evidence = np.concatenate([_evidence(_tag([weights[weight_at[found]]], steps)) for found in texts])
    calibration = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-(evidence @ calibration)))
        slope = evidence.T @ (toxic - p) - 0.01 * calibration
        bend = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.01 * np.eye(3)
        calibration += np.clip(np.linalg.solve(bend, slope), -2, 2)
    return ToxicityModel(weight_of, steps, calibration)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: Column, sample_rows: int = 3000, sample_chars: int = 20_000
) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled documents of each class with up to ``sample_chars`` characters.

    ``training`` tells which rows of ``docs`` may be learnt from. The sample is fixed by a hash of the id.
    It is drawn from ids alone; only the texts of the sample, a bounded number, are then read.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    narrow = docs.where(training & (F.char_length("text") <= sample_chars)).select("doc_id", key.alias("sampled_key"))
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").alias("sampled_label"))
    labelled = materialize(narrow.join(known, "doc_id").distinct(), "labelled-ids")
    order = [F.xxhash64("doc_id"), F.col("sampled_key")]
    chosen = [labelled.where(F.col("sampled_label") == label).orderBy(*order).limit(sample_rows) for label in (0, 1)]
    sample = chosen[0].unionByName(chosen[1]).select("sampled_key", "sampled_label")
    texts = docs.select("text", key.alias("sampled_key")).join(F.broadcast(sample), "sampled_key")
    rows = texts.dropDuplicates(["sampled_key", "sampled_label"]).orderBy("sampled_key", "sampled_label").collect()
    return train_tagger([r["text"] for r in rows], [r["sampled_label"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, span_threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, start and end of each offending word.

    Whole texts are tagged, in sequences of 64 words. Null and empty texts have no spans and the
    score of a text without evidence. Columns of these two names are replaced; all others stay.
    """
    kept = docs.drop("toxicity", "toxic_spans")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores, spans = [], []
            for part in _by_words(texts):
                tags = model.tag([words for _, words in part])
                scores.append(model.score(tags))
                spans += [_spans(text, found >= span_threshold) for (text, _), found in zip(part, tags)]
            columns = [
                pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *columns], names=[*batch.schema.names, "toxicity", "toxic_spans"]
            )

    schema = kept.withColumns(
        {"toxicity": F.lit(0.0), "toxic_spans": F.lit(None).cast("array<struct<start:int,end:int>>")}
    ).schema
    for field in schema:
        field.nullable = True
    return kept.mapInArrow(score, schema)


def _by_words(texts: list[str | None]) -> Iterator[list[tuple[str, list[str]]]]:
    part, size = [], 0
    for text in texts:
        part.append((text or "", words_of(text)))
        size += len(part[-1][1])
        if size >= _BATCH_WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _spans(text: str, chosen: np.ndarray) -> list[dict[str, int]]:
    if not chosen.any():
        return []
    return [{"start": m.start(), "end": m.end()} for m, hit in zip(_WORD.finditer(text), chosen) if hit]
