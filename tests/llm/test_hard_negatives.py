"""Hard negatives against a brute-force version. All vectors are made up for these tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from normfence.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor int"


def brute_force(rows, is_anchor, positives=5, negatives=10):
    whole = [(i, [math.floor(256 * x) for x in v], y) for i, v, y in rows]
    found = set()
    for a, va, ya in whole:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, y) for i, v, y in whole if i != a)
        for p, pid, _ in [s for s in scored if s[2] == ya][:positives]:
            fits = [s for s in scored if s[2] != ya and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            found |= {(a, pid, k, i, -p, -s) for k, (s, i, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block_rows, batch", [(8192, 10_000), (16, 7)])
def test_equals_brute_force(spark, block_rows, batch):
    """Equal vectors, a common label, tied scores and rows that cannot take part."""
    drawn = random.Random(4)
    centres = [[drawn.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    good = []
    for i in range(300):
        label = 0 if i % 3 == 0 else drawn.randrange(4)
        vector = [round(c + drawn.gauss(0, 0.1), 2) + 0.001 for c in centres[label]]
        good.append((i, good[-1][1] if i % 11 == 5 else vector, label))
    good.append((400, [0.0] * 20, 1))  # scores 0 with every row
    good.append((410, [1.0] * 20, 77))  # alone with its label
    good = [(i, np.float32(v).tolist(), y) for i, v, y in good]
    bad = [(20, None, 1), (30, good[0][1], None), (500, [None, *good[0][1][1:]], 1), (510, [math.nan] * 20, 2), (520, [math.inf] * 20, 2), (530, [], 1)]
    rows = [r for r in good if r[0] not in (20, 30)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + bad], SCHEMA).repartition(3)
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0, block_rows=block_rows, batch=batch)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 10 == 0)
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0
