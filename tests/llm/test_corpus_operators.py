"""Corpus operators against brute-force versions, round trips and held-out rows.

All texts, addresses and numbers are made up for these tests.
"""

import hashlib
import math
import random
import tracemalloc
from base64 import b32encode
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from normfence.llm import stages
from normfence.llm.components import connected_components
from normfence.llm.decontamination import contamination
from normfence.llm.exact_copies import exact_copies
from normfence.llm.language_model import CONTEXT, _blocks, byte_grams, dealt, log_probabilities, make_level, score_texts
from normfence.llm.packing import pack_documents
from normfence.llm.personal_data import find_personal_data, pattern_spans, train_span_tagger
from normfence.llm.similar_parts import shared_parts
from normfence.llm.similar_texts import may_link, similar_texts, sketch
from normfence.llm.stages import drop_near_copies
from normfence.llm.toxicity import score_toxicity, train_tagger
from normfence.llm.url_filter import judge_urls, labelled_urls, train_url_model
from normfence.llm.warc import capture_index, merge_runs, write_archives

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ra", "ne", "so", "vi") for c in ("n", "r", "s", "t")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows, clashing columns."""
    base, shared = prose(1, 120), prose(2, 70)
    rows = [(k, prose(100 + k, 40 + 5 * k)) for k in range(12)]
    rows += [(20, base), (21, base.upper()), (22, base), (22, base)]
    for k in range(12):  # each differs from the first text in two more words
        changed = base.split()
        changed[10 * k : 10 * k + 2] = ["new", f"word{k}"]
        rows.append((30 + k, " ".join(changed)))
    rows += [(50, prose(3, 40) + " " + shared + " " + prose(4, 30)), (51, shared + "\n" + prose(5, 90))]
    rows += [(60, None), (61, ""), (62, " \n"), (None, "no id at all"), (63, "two words"), (64, prose(6, 9000))]
    return spark.createDataFrame(
        [(i, t, "en", f"s{(i or 0) % 5}", i, "x") for i, t in rows],
        "doc_id long, text string, lang string, source string, member long, digest string",
    ).repartition(3)


def texts_of(docs):
    return [(r["doc_id"], (r["text"] or "")) for r in docs.collect()]


def test_exact_copies(docs):
    rows = exact_copies(docs, prefix_chars=16).collect()
    groups = defaultdict(list)
    for i, t in texts_of(docs):
        groups[t.lower()].append(i)
    expected = Counter((i, max((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g)
    assert Counter((r["id"], r["keep_id"], r["group_size"]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups)


def test_similar_texts_equal_brute_force(docs):
    def shingles(text):
        w = text.lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts_of(docs) if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    for limit in (4_000_000, 200):  # regions joined whole, and split into many blocks
        found = similar_texts(docs, block_shingles=limit).where("id is not null").collect()
        assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_sketches_never_miss_a_similar_set(percent):
    drawn = np.random.default_rng(percent)
    sets = [np.unique(drawn.integers(0, 1 << 62, int(n)).astype(np.uint64)) for n in drawn.integers(1, 300, 60)]
    sets += [np.unique(np.append(s[int(len(s) * drawn.random() * 0.3) :], s[:1] + np.uint64(1))) for s in sets[:30]] + sets[:3]
    alike = lambda a, b: 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))
    linked = [any(alike(a, b) for k, b in enumerate(sets) if k != i) for i, a in enumerate(sets)]
    found = may_link([sketch(s) for s in sets], np.array([len(s) for s in sets]), percent)
    assert found[linked].all() and any(linked)
    assert percent < 50 or not found.all()  # sketches only tell sets apart that must share most shingles


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_contamination_equals_brute_force(spark, docs):
    items = [(1, prose(2, 70)), (2, "two words"), (3, None), (None, prose(1, 20)), (5, prose(999, 30)), (5, prose(100, 13))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = Counter(
        (r["id"], r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in contamination(docs, benchmark).collect()
    )
    expected = Counter()
    for i, text in texts_of(docs):
        words, hit, names = text.lower().split(), set(), set()
        for item, passage in items:
            terms = (passage or "").lower().split()
            size = min(13, len(terms))
            for k in range(len(terms) - size + 1 if size else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == terms[k : k + size]:
                        hit.update(range(at, at + size))
                        names |= {str(item)} if item is not None else set()
        expected[i, len(words), len(hit), tuple(sorted(names)), bool(hit) and 20 * len(hit) >= len(words)] += 1
    assert found == expected


def test_packing_keeps_every_word_and_every_rule(docs):
    pieces = pack_documents(docs, capacity=200, shard_rows=10).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    words = Counter()
    for p in pieces:
        words[p["doc_id"]] += p["n_words"]
        assert p["bin_offset"] + p["n_words"] <= 200
    expected = Counter()
    for i, t in texts_of(docs):
        expected[i] += len(t.split())
    assert words == expected
    bins = defaultdict(list)
    for p in pieces:
        bins[p["bin_id"]].append(p)
    for held in bins.values():
        assert len({source[p["doc_id"]] for p in held}) == len(held)
        spans = sorted((p["bin_offset"], p["bin_offset"] + p["n_words"]) for p in held)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_url_rules_and_classifier(spark):
    urls = ["http://a.net/x", "https://WWW.example.net/en/1?q", "http://example.com/de/", "http://free-casino-pills.example.com/win",
            "http://library.example.com/en/", "no url", None, "http://notnet/x", "http://a.org/fr/#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    rows = {r["page_id"]: r for r in judge_urls(pages, train_url_model(labelled_urls(spark)), rules).collect()}
    assert [rows[k]["rule"] for k in range(9)] == ["net/", "example.net/en/", "example.com/de/", None, None, None, None, None, "org/fr/"]
    assert [rows[k]["verdict"] for k in range(9)] == ["block", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert (rows[1]["host"], rows[1]["path"], rows[6]["host"], rows[6]["path"]) == ("www.example.net", "/en/1", "", "")


def test_toxicity_on_held_out_texts(spark):
    def text(k, toxic):
        words = prose(k, 80).split()
        for place in range(5, 80, 12) if toxic else ():
            words[place] = ("blockhead", "nitwit", "Scoundrel!")[place // 12 % 3]
        return " ".join(words)

    model = train_tagger([text(k, k % 2) for k in range(120)], [k % 2 for k in range(120)])
    rows = [(k, text(k, k % 2), "own column") for k in range(500, 540)] + [(1, None, "x"), (2, "", "x")]
    found = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxicity string"), model).collect()
    assert all((r["toxicity"] >= 0.7) == bool(r["doc_id"] % 2) for r in found if r["doc_id"] >= 500)
    assert all(r["toxicity"] < 0.7 and not r["toxic_spans"] for r in found if r["doc_id"] < 500)
    flagged = {r["text"][s["start"] : s["end"]] for r in found for s in r["toxic_spans"]}
    assert flagged == {"blockhead", "nitwit", "Scoundrel"}
    assert train_tagger([], []).score([np.zeros(0)])[0] < 1e-9


def test_personal_data(spark):
    text = "Write to Jo.Doe+x@mail.example.org, call +44 (0)20 7946-0958, from 10.0.0.255 or 10.0.0.256; pay 4111 1111 1111 1111 or 4111111111111112."
    found = [(k, text[s:e]) for k, s, e in pattern_spans(text)]
    assert found == [("email", "Jo.Doe+x@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 (0)20 7946-0958")]
    draw = random.Random(3)
    number = lambda: "+" + "".join(draw.choices("123456789", k=2)) + " " + "".join(draw.choices("0123456789", k=9))
    texts = [f"{prose(k, 12)} {number()} {prose(k + 500, 8)} {draw.randrange(9999)} {prose(k, 5)}" for k in range(150)]
    tagger = train_span_tagger(texts)
    rows = [(k, f"é {prose(k, 9)} {number().replace('+', '00')} {prose(k, 9)}") for k in range(900, 940)] + [(1, None), (2, "")]
    result = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()
    assert sum(any(s["kind"] == "phone" for s in r["tagged_spans"]) for r in result) >= 30
    assert all(not r["tagged_spans"] and not r["pattern_spans"] for r in result if r["doc_id"] < 900)


def test_language_model(docs):
    known = F.col("doc_id") % 3 != 0
    rows = score_texts(docs, known, block_bytes=4000, owner_bytes=6000).collect()
    counts, seen = Counter(), []
    for i, t in texts_of(docs):
        if i is not None and i % 3:
            counts.update([*t.lower().split(), None])
            seen.append(t.lower().encode())
    total, distinct = sum(counts.values()), len(counts)
    grams, times = np.unique(byte_grams(seen), return_counts=True)
    levels = [make_level(grams & np.uint64((1 << 8 * (k + 1)) - 1), times) for k in range(CONTEXT + 1)]
    expected = []
    for i, t in texts_of(docs):
        words = [*t.lower().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        score = log_probabilities(byte_grams([t.lower().encode()]), levels).sum()
        expected.append((i or -1, len(words), sum(w in counts for w in words), total, base, score))
    found = sorted((r["doc_id"] or -1, *r[1:]) for r in rows)
    for got, want in zip(found, sorted(expected), strict=True):
        assert got[:4] == want[:4] and got[4:] == pytest.approx(want[4:], rel=1e-5)
    for context in (b"karan", b"zzzzz", b"\0\0\0\0k"):
        after = np.arange(256).astype(np.uint64) + np.uint64(int.from_bytes(context, "big") << 8)
        assert (10 ** log_probabilities(after, levels)).sum() == pytest.approx(1)


def test_language_model_reads_one_block_of_texts_at_a_time(spark):
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text"))
    stored = _blocks(docs, F.lit(True), 1000)
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in stored.inputFiles()]
    groups = [m.row_group(k).num_rows for m in files for k in range(m.num_row_groups)]
    assert groups == [1] * 4 and stored.agg(F.sum(F.size("texts"))).first()[0] == 40


def test_language_model_spreads_a_frequent_ending_over_owners():
    owners = 1000
    keys = np.unique(byte_grams([f"{a}{b}{c}e {d}".encode() for a in "abcdefgh" for b in "abcdefgh" for c in "abcdefghijklmnop" for d in "abcdefgh"]))
    keys = keys[(keys >> np.uint64(8)) & np.uint64(0xFFFF) == int.from_bytes(b"e ", "big")]
    tracemalloc.start()
    order, ends = dealt(1, keys, owners)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    held = [set((keys[order[a:b]] >> np.uint64(8) & np.uint64(0xFFFFFF)).tolist()) for a, b in zip(ends, ends[1:])]
    assert sorted(order.tolist()) == list(range(len(keys))) and sum(map(len, held)) == 16
    assert max(np.diff(ends)) <= len(keys) / 4
    assert peak < 100 * len(keys) + 100 * owners  # not one flag per key and owner


def test_loser_tree_merges_any_runs():
    draw = random.Random(1)
    for count in range(9):
        runs = [sorted((draw.randrange(20),) for _ in range(draw.randrange(6))) for _ in range(count)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_archive_round_trip(spark, scratch):
    rows = [(1, "http://b.example/x", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, "http://a.example/", "same"), (3, None, "same"), (4, "http://a.example/", None)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc", F.timestamp_seconds("page_id"))
    found = capture_index(spark, f"{scratch}/warc").collect()
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in found]
    assert keys == sorted(keys)
    digest = lambda data: b32encode(hashlib.sha1(data).digest()).decode()
    for r in found:
        data = (rows[r["page_id"] - 1][2] or "").encode()
        kind = ("revisit", 3) if r["page_id"] == 2 else ("response", None)
        assert (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) == (len(data), digest(data), *kind)


def test_shared_parts_splits_at_gaps():
    words = np.random.default_rng(5).integers(0, 1 << 60, 1000).astype(np.uint64)
    first, second, between = words[:56], words[100:156], words[200:400]
    near = [np.concatenate([part[:26], words[at : at + 5], part[31:]]) for part, at in ((first, 500), (second, 600))]
    own, other = np.concatenate([first, second]), np.concatenate([near[0], between, near[1]])
    for pair in ((own, other), (other, own)):
        found = sorted(shared_parts(*pair, 0.8, 46))
        assert len(found) == 2 and all(b - a >= 50 and d - c >= 50 for a, b, c, d, _ in found)


def test_near_copies_leave_other_texts_with_their_id(spark):
    long = " ".join(f"word{k}" for k in range(100))
    rows = [(1, long), (5, long + " more"), (5, "another text with the same id"), (None, long), (7, None)]
    kept = drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([rows[0], *rows[2:]])


def test_pipeline_on_odd_and_empty_tables(spark, docs, scratch):
    labels = spark.createDataFrame([(k, 1, 0) for k in range(12)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(105, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert 5 not in kept and {0, 1, 50, 51, 63, 64, None} <= kept and len(kept & {20, 21, 22, *range(30, 42)}) == 1
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), scratch).columns == docs.columns, name
    assert stages.pack(spark, docs.limit(0), scratch).count() == 0
