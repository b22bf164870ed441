"""The license scan against a brute-force version. All texts are made up for these tests."""

import random
import re
from collections import Counter

from normfence.llm.license_rules import license_rules
from normfence.llm.licenses import scan_licenses

PHRASES = (("gnu general public license", "gpl"), ("mit license", "mit"), ("cc by", "cc-by"))
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICE = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"


def brute_force(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    named = [(i, label) for i in range(len(words)) for p, label in PHRASES if words[i : i + len(p.split())] == p.split()]
    found = []
    for i in range(len(words)):
        here = [(r.rank, -len(m[0].split(" ")), r.label) for r in license_rules() if (m := re.match(f"{r.pattern}(?= |$)", " ".join(words[i : i + 40])))]
        if here:
            rank, shorter, label = min(here)
            found.append((i, i - shorter, label, rank))
    inside = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and b != a
    overlap = lambda a, b: a[0] < b[1] and b[0] < a[1]
    kept = [a for a in found if not any(overlap(a, b) and b[3] < a[3] or inside(a, b) and b[3] == a[3] for b in found)]
    return len(words), tuple(named), tuple(kept)


def test_scan_equals_brute_force(spark):
    drawn = random.Random(8)
    pieces = [
        "the", "Code", "GNU General Public License", "version 3.0", "v2", "MIT License", "mit", "CC BY-SA 4.0", "cc-by", "Apache-2.0",
        "licensed under the", "Apache License, Version 2.0", "GPLv3", "lgpl 2.1", "license", "ünïcode", NOTICE, "...", "2",
    ]
    texts = [" ".join(drawn.choices(pieces, k=drawn.randrange(1, 25))) for _ in range(80)]
    texts += [None, "", " \n", "x" * 100_000, "mit license " * 300, texts[0], texts[0]]
    docs = spark.createDataFrame([(i if i else None, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, words int, label string")
    found = Counter(
        (r["id"], r["n_words"], tuple(map(tuple, r["phrases"])), tuple((d["start"], d["end"], d["label"], d["rank"]) for d in r["detections"]))
        for r in scan_licenses(docs, PHRASES).collect()
    )
    expected = Counter((i if i else None, *brute_force(t)) for i, t in enumerate(texts))
    assert found == expected
    assert scan_licenses(docs.limit(0), PHRASES).count() == 0


def test_labels_of_known_wordings(spark):
    wordings = {
        "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
        "SPDX-License-Identifier: GPL-3.0-only": ["gpl-3.0"],
        f"The MIT License\n\n{NOTICE}": ["mit", "mit"],
        "released under the same license": ["unnamed-license"],
        "Apache the helicopter, and a cc to by-standers": [],
    }
    docs = spark.createDataFrame(list(enumerate(wordings)), "doc_id long, text string")
    labels = {r["id"]: [d["label"] for d in r["detections"]] for r in scan_licenses(docs).collect()}
    assert labels == dict(enumerate(wordings.values()))


def test_rules_start_with_their_keyword():
    rules = license_rules()
    assert len(rules) > 200 and all(re.fullmatch(r"[a-z0-9]+", r.keyword) and r.pattern.startswith(r.keyword) for r in rules)
