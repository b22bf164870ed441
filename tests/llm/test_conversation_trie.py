"""The conversation trie against a brute-force version. All turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from normfence.llm.conversation_trie import centroid_totals, conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.add(
            (
                ids[0], len(node), members[node[:-1]][0] if node else None, len(ids),
                sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below), saved,
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return rows


def test_centroid_totals_of_odd_shapes():
    chain = np.arange(-1, 999)
    star = np.array([-1] + [0] * 999)
    drawn = random.Random(3)
    bushy = np.array([-1, -1] + [drawn.randrange(i) for i in range(2, 1000)])
    for parent in (chain, star, bushy, np.array([-1]), np.array([], dtype=np.int64)):
        values = np.array([[i % 7, i] for i in range(len(parent))], dtype=np.int64).reshape(-1, 2)
        expected = values.copy()
        for i in range(len(parent) - 1, -1, -1):
            if parent[i] >= 0:
                expected[parent[i]] += expected[i]
        assert (centroid_totals(parent, values) == expected).all()


@pytest.mark.parametrize("tree_rows", [3, 40, 200_000])
def test_trie_equals_brute_force(spark, tree_rows):
    """Copies, long and branching conversations, null turns, roles and texts, and one far longer than the rest."""
    drawn, rows, conversations = random.Random(5), [], {}
    for c in [*range(60), 5000, 9000, -3]:
        turns = [(drawn.choice(["user", "assistant", None]), drawn.choice(["", "yes", "nö 😀", None])) for _ in range(drawn.randrange(1, 7))]
        if c % 3 == 0:
            turns = [("system", "be kind"), ("user", "hello")] + turns[:2]
        if c == 7:
            turns = turns * 10
        conversations[c] = [(r or "", t or "") for r, t in turns]
        numbers = [None, *range(5000, 5000 + 3000 * len(turns), 3000)]
        rows += [(c, n, r, t, "x", 1) for n, (r, t) in zip(numbers, turns)]
    conversations |= {777: [], 778: []}
    rows.append((None, 1, "user", "belongs nowhere", "x", 1))
    drawn.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string, node_1 int")
    others = spark.createDataFrame([(777,), (778,), (5,), (None,)], "conv_id long")
    found = conversation_trie(turns, others, tree_rows)
    assert found.columns == COLUMNS
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(conversations)
    assert conversation_trie(turns.limit(0), None, tree_rows).count() == 0
