"""The line parser agrees with a plain-Python statement of the same rules on generated lines."""

import datetime as dt
import math
import random
import re

from normfence.layout import CATEGORICAL_FIELDS, FEATURE_FIELDS, LABEL_FIELD, N_FIELDS
from normfence.plans.lines import ingest_records, quarantine_bad_lines

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
# Tokens made up for the test: plain numbers, padded numbers and broken values.
TOKENS = ["0", "215", "215.0", "-0.5", "1.0E-20", " 12 ", "3.", ".5", "+7", "1e999", "", "NA", "-", "1.2.3", "0x1F", "∞", "nan"]
SYMBOLS = ["tcp", "UDP", "http", "SF", "", "x" * 300]
LABELS = ["normal.", "normal", "Normal.", "normal. ", "", "synstorm."]


def expected(line: str):
    """(reason, features, label) by the written rules."""
    text = line[:-1] if line.endswith("\r") else line
    fields = text.split(",")
    if len(fields) != N_FIELDS:
        return "field_count", None, None
    values = []
    for i in FEATURE_FIELDS:
        token = fields[i].strip(" ")
        if not NUMBER.fullmatch(token):
            return "bad_number", None, None
        v = float(token)
        if not math.isfinite(v):
            return "bad_number", None, None
        values.append(v)
    label = fields[LABEL_FIELD] or None
    return None, values, label


def random_line(rng: random.Random) -> str:
    n = rng.choice([N_FIELDS] * 6 + [N_FIELDS - 1, N_FIELDS + 1, 1, 60])
    fields = []
    for i in range(n):
        if i in CATEGORICAL_FIELDS:
            fields.append(rng.choice(SYMBOLS))
        elif i == LABEL_FIELD and n == N_FIELDS:
            fields.append(rng.choice(LABELS))
        else:
            fields.append(rng.choice(TOKENS[:8]) if rng.random() < 0.97 else rng.choice(TOKENS))
    line = ",".join(fields)
    return line + "\r" if rng.random() < 0.1 else line


def test_parser_matches_the_rules(spark):
    rng = random.Random(11)
    lines = [random_line(rng) for _ in range(400)]
    t0 = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame(
        [(i, 1, 0, t0, line) for i, line in enumerate(lines)],
        "line_id BIGINT, sensor_id BIGINT, batch_seq INT, arrived_at TIMESTAMP, line STRING",
    )
    good = {r["line_id"]: (r["features"], r["label"]) for r in ingest_records(df).collect()}
    bad = {r["line_id"]: r["reason"] for r in quarantine_bad_lines(df).collect()}
    assert len(good) + len(bad) == len(lines) and not set(good) & set(bad)
    for i, line in enumerate(lines):
        reason, values, label = expected(line)
        if reason is None:
            assert good[i] == (values, label), line
        else:
            assert bad[i] == reason, line
    assert 0 < len(bad) < len(lines)
