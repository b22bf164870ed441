"""Personal data in texts: fixed patterns, and a character-level recurrent tagger that adds what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Only tried from the start of a number, which keeps the time in proportion to long runs of digits.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]")
_SIGNAL = re.compile(r"[0-9@]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``local@domain``, each found from its ``@``, so the time is in proportion to the text.

    Whether an address is complete depends only on what follows the ``@``, so the name before it is
    taken from the start of its run of characters, or from the end of the address before.
    """
    ended, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > ended and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            ended = domain.end()
            yield start, ended
        at = text.find("@", max(at + 1, ended))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Emails, IPv4 addresses, card and phone numbers by their written form, by kind and place."""
    digits = lambda m: _NOT_DIGITS.sub("", m.group())
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged span can be what its tag says: card check digits and number lengths still count."""
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    if kind == "email":
        return "@" in text
    if kind == "ip":
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 16 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


# Characters as the tagger sees them: letters by case, digits, white space, ASCII marks one by one, others.
_CLASSES = np.full(128, 3)
_CLASSES[[ord(c) for c in "abcdefghijklmnopqrstuvwxyz"]] = 0
_CLASSES[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASSES[[ord(c) for c in "0123456789"]] = 2
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_CLASSES[[ord(c) for c in _MARKS]] = np.arange(len(_MARKS)) + 5
_N_CLASSES, _PAD = len(_MARKS) + 6, len(_MARKS) + 5
_WINDOW, _STRIDE = 64, 32


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, _CLASSES[np.minimum(codes, 127)], 4)


def _lstm(w: np.ndarray, u: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, list]:
    """Run an LSTM over the columns of ``ids``; gates are input, forget, output and candidate."""
    rows, length = ids.shape
    size = u.shape[0]
    h, c, states, cache = np.zeros((rows, size)), np.zeros((rows, size)), np.empty((rows, length, size)), []
    for t in range(length):
        z = w[ids[:, t]] + h @ u
        gate, new = 1 / (1 + np.exp(-z[:, : 3 * size])), np.tanh(z[:, 3 * size :])
        i, f, o = np.split(gate, 3, axis=1)
        before, old = h, c
        c = f * old + i * new
        squashed = np.tanh(c)
        h = o * squashed
        states[:, t] = h
        cache.append((before, old, i, f, o, new, squashed))
    return states, cache


def _lstm_slopes(w: np.ndarray, u: np.ndarray, ids: np.ndarray, cache: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``w`` and ``u`` for the gradients ``slopes`` of the states."""
    dw, du = np.zeros_like(w), np.zeros_like(u)
    dh, dc = np.zeros_like(slopes[:, 0]), np.zeros_like(slopes[:, 0])
    for t in range(ids.shape[1] - 1, -1, -1):
        before, old, i, f, o, new, squashed = cache[t]
        dh = dh + slopes[:, t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.hstack([dc * new * i * (1 - i), dc * old * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)])
        np.add.at(dw, ids[:, t], dz)
        du += before.T @ dz
        dh, dc = dz @ u.T, dc * f
    return dw, du


def _tag_slopes(scores: np.ndarray, steps: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the CRF's negative log-likelihood for emission scores and transition scores."""
    rows, length, kinds = scores.shape
    emit = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(steps)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (emit[:, t + 1] * back[:, t + 1]) @ move.T
        back[:, t] = now / now.sum(1, keepdims=True)
    found = ahead * back
    found /= found.sum(2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * move * (emit * back)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    real = np.zeros_like(steps)
    np.add.at(real, (tags[:, :-1], tags[:, 1:]), 1)
    return found - np.eye(kinds)[tags], pairs.sum((0, 1)) - real


@dataclass
class SpanTagger:
    """A bidirectional LSTM over character classes, with CRF transitions between tags."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, size: int = 12, seed: int = 7) -> SpanTagger:
        draw = np.random.default_rng(seed).normal
        kinds = len(KINDS) + 1
        shapes = {"w1": (_N_CLASSES, 4 * size), "u1": (size, 4 * size), "w2": (_N_CLASSES, 4 * size), "u2": (size, 4 * size)}
        weights = {name: draw(0, 0.3, shape) for name, shape in shapes.items()}
        return cls(weights | {"out": draw(0, 0.3, (2 * size + 1, kinds)), "steps": np.zeros((kinds, kinds))})

    def _states(self, ids: np.ndarray) -> tuple[np.ndarray, list, list]:
        w = self.weights
        ahead, first = _lstm(w["w1"], w["u1"], ids)
        back, second = _lstm(w["w2"], w["u2"], ids[:, ::-1])
        return np.concatenate([ahead, back[:, ::-1], np.ones((*ids.shape, 1))], axis=2), first, second

    def train(self, ids: np.ndarray, tags: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.02) -> None:
        """Fit with Adam on windows of character classes and their tags."""
        w, size, count = self.weights, self.weights["u1"].shape[0], 0
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        shuffle = np.random.default_rng(11)
        for _ in range(epochs):
            for rows in np.array_split(shuffle.permutation(len(ids)), max(1, len(ids) // batch)):
                states, first, second = self._states(ids[rows])
                slopes, steps = _tag_slopes(states @ w["out"], w["steps"], tags[rows])
                inner = slopes @ w["out"].T
                grads = {"out": np.einsum("btk,btj->kj", states, slopes), "steps": steps}
                grads["w1"], grads["u1"] = _lstm_slopes(w["w1"], w["u1"], ids[rows], first, inner[:, :, :size])
                grads["w2"], grads["u2"] = _lstm_slopes(
                    w["w2"], w["u2"], ids[rows][:, ::-1], second, inner[:, ::-1, size : 2 * size]
                )
                count += 1
                for name, grad in grads.items():
                    grad = grad / len(rows)
                    mean[name] += 0.1 * (grad - mean[name])
                    square[name] += 0.01 * (grad**2 - square[name])
                    w[name] -= rate * (mean[name] / (1 - 0.9**count)) / (np.sqrt(square[name] / (1 - 0.99**count)) + 1e-8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window (Viterbi)."""
        scores = self._states(ids)[0] @ self.weights["out"]
        best, origins = scores[:, 0], []
        for t in range(1, ids.shape[1]):
            ways = best[:, :, None] + self.weights["steps"]
            origins.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = np.empty(ids.shape, np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(ids.shape[1] - 1, 0, -1):
            tags[:, t - 1] = np.take_along_axis(origins[t - 1], tags[:, t, None], 1)[:, 0]
        return tags

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Tagged spans of each text.

        Windows overlap by half, and each character takes its tag from the window in which it lies
        nearest the middle. All kinds need a digit or an ``@``, so windows without either are clean.
        """
        places, windows = [], []
        for number, text in enumerate(texts):
            starts = sorted({s for m in _SIGNAL.finditer(text) for s in _starts(m.start())})
            if starts:
                ids = np.concatenate([np.full(_STRIDE, _PAD), character_classes(text), np.full(2 * _WINDOW, _PAD)])
                places += [(number, s) for s in starts]
                windows += [ids[s + _STRIDE : s + _STRIDE + _WINDOW] for s in starts]
        found: list[list[Span]] = [[] for _ in texts]
        middle = slice(_STRIDE // 2, _STRIDE // 2 + _STRIDE)
        tags = [self.decode(np.array(windows[k : k + 2048]))[:, middle] for k in range(0, len(windows), 2048)]
        for (number, start), row in zip(places, (row for part in tags for row in part)):
            for at in np.flatnonzero(row):
                place, kind, spans = start + middle.start + int(at), KINDS[row[at] - 1], found[number]
                if spans and spans[-1][0] == kind and spans[-1][2] == place:
                    spans[-1] = (kind, spans[-1][1], place + 1)
                elif place < len(texts[number]):
                    spans.append((kind, place, place + 1))
        return found


def _starts(place: int) -> tuple[int, int, int]:
    """Starts of the windows whose middle half holds the character or adjoins that one."""
    own = (place + _STRIDE // 2) // _STRIDE * _STRIDE - _STRIDE
    return own - _STRIDE if own >= 0 else own, own, own + _STRIDE


def train_span_tagger(texts: list[str], max_windows: int = 1500) -> SpanTagger:
    """Train on spans labelled by the patterns, and on the same windows with ``+`` written as ``00``.

    The second form is one that the patterns do not know.
    """
    ids, tags = [], []
    for text in texts:
        for form in (text, re.sub(r"\+(?=[0-9])", "00", text)):
            labels = np.zeros(len(text) + text.count("+") + 2 * _WINDOW, np.int64)
            shift = [m.start() for m in re.finditer(r"\+(?=[0-9])", text)] if form is not text else []
            moved = lambda place: place + sum(p < place for p in shift)
            for kind, start, end in pattern_spans(text):
                labels[moved(start) : moved(end)] = KINDS.index(kind) + 1
            classes = np.concatenate([character_classes(form), np.full(2 * _WINDOW, _PAD)])
            for start in sorted({m.start() // _WINDOW * _WINDOW for m in _SIGNAL.finditer(form)}):
                ids.append(classes[start : start + _WINDOW])
                tags.append(labels[start : start + _WINDOW])
    tagger = SpanTagger.untrained()
    if ids:
        chosen = np.random.default_rng(5).permutation(len(ids))[:max_windows]
        tagger.train(np.array(ids)[chosen], np.array(tags)[chosen])
    return tagger


def fit_span_tagger(docs: DataFrame, sample_rows: int = 1000, sample_chars: int = 5000) -> SpanTagger | None:
    """Train on at most ``sample_rows`` texts of up to ``sample_chars`` characters that hold a digit or ``@``."""
    wanted = docs.where(F.col("text").rlike("[0-9@]") & (F.char_length("text") <= sample_chars)).select("doc_id", "text")
    rows = wanted.orderBy(F.xxhash64("doc_id"), "text").limit(sample_rows).collect()
    return train_span_tagger([r["text"] for r in rows]) if rows else None


def find_personal_data(docs: DataFrame, tagger: SpanTagger | None, least_characters: int = 8) -> DataFrame:
    """``doc_id, pattern_spans, tagged_spans`` per row; spans are ``kind, start, end`` in code points.

    ``tagged_spans`` holds what the tagger adds: plausible spans of ``least_characters`` or more that
    overlap no pattern span. Null and empty texts have none. Repeated rows get equal results.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                fixed = [pattern_spans(text) for text in texts]
                added = tagger.spans(texts) if tagger else [[] for _ in texts]
                extra = [
                    [
                        (tag, start, end)
                        for tag, start, end in tagged
                        if end - start >= least_characters
                        and plausible(tag, text[start:end])
                        and all(end <= s or e <= start for _, s, e in known)
                    ]
                    for text, tagged, known in zip(texts, added, fixed)
                ]
                columns = [part.column("doc_id"), *(pa.array(list(map(rows, spans)), kind) for spans in (fixed, extra))]
                yield pa.record_batch(columns, names=["doc_id", "pattern_spans", "tagged_spans"])

    spans = "array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, f"doc_id long, pattern_spans {spans}, tagged_spans {spans}"
    )
