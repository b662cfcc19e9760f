import random

import numpy as np

from vitalake.llm import near_copies
from vitalake.llm.components import connected_components
from vitalake.llm.near_copies import drop_near_copies, estimated_similarity, minima, near_copy_groups, packed_low_bits

SCHEMA = "text string, doc_id bigint, cluster string, component_id int"


def _texts():
    """Made-up texts: a large family of edited copies, small families, exact copies, odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    out = []
    for family, size in ((0, 60), (1, 9), (2, 9), (3, 1), (4, 1)):
        base = [word() for _ in range(150)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    return out + out[:5] + [out[0].upper(), "", None, "  \n", "one", "ONE", "one two", "two one", "é " * 50_000]


def _expected(texts, words, percent):
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {(i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_groups_match_brute_force(spark, monkeypatch):
    texts = _texts()
    docs = spark.createDataFrame([(t, i, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    assert set(map(tuple, near_copy_groups(docs, 3, 85).collect())) == _expected(texts, 3, 85)
    monkeypatch.setattr(near_copies, "SIGNATURE_BLOCK", 16)
    monkeypatch.setattr(near_copies, "TEXT_BLOCK", 8)
    assert set(map(tuple, near_copy_groups(docs).collect())) == _expected(texts, 5, 80)


def test_dropping_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([("a b", 2, None, 1), ("a b", 1, None, 1), ("a b", None, None, 1)], SCHEMA)
    kept = drop_near_copies(docs)
    assert set(kept.columns) == set(docs.columns)
    assert {r.doc_id for r in kept.collect()} == {1, None}


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**63, 3000, np.uint64)
    for shared in (0, 1500, 2700):
        b = np.r_[a[:shared], rng.integers(0, 2**63, 3000 - shared, np.uint64)]
        sign = lambda s: packed_low_bits(minima(s))[None]
        assert abs(estimated_similarity(sign(a), sign(b))[0, 0] - shared / (6000 - shared)) < 0.13


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (11, 10)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()))
    assert got == {**dict.fromkeys(range(11, 41), 10), **dict.fromkeys(range(101, 130), 100)}


def test_few_word_hashes_stay_in_memory():
    words = [f"w{i}" for i in range(250_000)]
    for i in range(0, len(words), 1000):
        assert len(near_copies.shingle_set(" ".join(words[i : i + 1000]), 5)) == 996
    assert len(near_copies._HASHES) <= 100_000
