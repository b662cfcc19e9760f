import random
import re
from collections import defaultdict

import pytest

from vitalake.llm.prefix_trie import NODE_COLUMNS, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def expected_nodes(rows, extra=()):
    """Every beginning of every conversation, by brute force."""
    turns = defaultdict(list, {c: [] for c in extra})
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    sequences = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for c, s in sequences.items():
        for depth in range(len(s) + 1):
            members[s[:depth]].append(c)
    words = {n: len(re.findall("[^\x20\x09-\x0d]+", n[-1][1])) if n else 0 for n in members}
    result = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        result.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n in below),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * words[n] for n in below),
            tuple(sorted(c for c in convs if len(sequences[c]) == len(node))),
        ))
    return result


def built_nodes(spark, rows, extra=(), **options):
    ids = spark.createDataFrame([(c,) for c in extra], "conv_id long") if extra else None
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, **options)
    ends = defaultdict(list)
    for r in trie.members.collect():
        ends[r.sequence_id].append(r.conv_id)
    found = [tuple(r)[:-1] + (tuple(sorted(ends.get(r.sequence_id, ()))),) for r in trie.nodes.collect()]
    assert len(found) == len(set(found))
    assert trie.nodes.columns == NODE_COLUMNS
    return set(found)


@pytest.mark.parametrize("container_turns", [1, 12, 100_000])
def test_nodes_equal_brute_force(spark, container_turns):
    draw = random.Random(container_turns)
    rows = []  # made-up chats: many share their first turns, a third are copies
    for conv_id in range(60):
        chat = [("user", "a b"), ("bot", "c")] if conv_id % 3 == 0 else []
        chat += [] if conv_id % 3 == 0 else [("user", "hi"), ("bot", "x  y z"), ("user", "ok")][: draw.randrange(4)]
        chat += [] if conv_id % 3 == 0 else [(draw.choice("ub"), draw.choice(["", "d", "e f"])) for _ in range(3)]
        rows += [(conv_id, i, role, text, "clash") for i, (role, text) in enumerate(chat)]
    draw.shuffle(rows)
    assert built_nodes(spark, rows, (1000, 1001, 3), container_turns=container_turns) == expected_nodes(
        rows, (1000, 1001, 3)
    )


def test_nulls_repeats_and_long_conversations(spark):
    rows = [(1, None, None, None, None), (1, 1, "u", "x", None), (2, 0, "", "", None), (2, 5, "u", "x", None)]
    rows += [(None, 0, "u", "lost", None), (3, 0, "", "", None), (3, 0, "", "", None)]
    rows += [(4, i, "u", f"turn {i}", None) for i in range(300)]
    rows += [(5, i, "u", f"turn {i}", None) for i in range(299)] + [(6, 0, "u", "word " * 50_000, None)]
    for container_turns in (10, 100_000):
        assert built_nodes(spark, rows, container_turns=container_turns) == expected_nodes(rows)


def test_no_conversations(spark):
    assert built_nodes(spark, []) == set()
