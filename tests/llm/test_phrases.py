import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from vitalake.llm import phrases
from vitalake.llm.phrases import phrase_scores

SCHEMA = "doc_id long, text string, lang string, phrase string, a string"


def expected(rows, min_count, top):
    """Every phrase of up to four words, counted and scored by brute force."""
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        total = sum(c for p, c in found.items() if len(p) == 1)
        scored = []
        for p, a in found.items():
            if len(p) < 2 or a < min_count:
                continue
            score, _, left, right = min(
                (2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                for k in range(1, len(p))
            )
            parts = [q for q, c in found.items() if len(q) > len(p) and c >= min_count and 100 * c >= 80 * a]
            if not any(q[i : i + len(p)] == p for q in parts for i in range(len(q) - len(p) + 1)):
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(result)


def mined(spark, rows, **options):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, phrase_scores(docs, **options).collect()))


def made_up_texts(seed):
    """Random texts in which some phrases of two to four words keep coming back."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(30)] + ["Äh", "N", "n"]
    fixed = [[draw.choice(words) for _ in range(draw.randrange(2, 6))] for _ in range(25)]
    rows = []
    for i in range(150):
        tokens = []
        for _ in range(40):
            tokens += draw.choice(fixed) if draw.random() < 0.4 else [draw.choice(words)]
            tokens += [draw.choice([".", ",", "\n"])] if draw.random() < 0.1 else []
        rows.append((i, " ".join(tokens), draw.choice(["en", "en", None]), None, "clash"))
    return rows


@pytest.mark.parametrize(("min_count", "top", "at_once"), [(3, 20, 500), (5, 100_000, 1 << 22), (8, 60, 3000)])
def test_phrases_equal_brute_force(spark, monkeypatch, min_count, top, at_once):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 100)
    rows = made_up_texts(top)
    assert mined(spark, rows, min_count=min_count, top=top, words_at_once=at_once) == expected(rows, min_count, top)


def test_filters_reach_the_driver_packed(spark, monkeypatch):
    """The driver's memory follows the size of the table of bits, not the number of phrases."""
    monkeypatch.setattr(phrases, "FILTER_BITS", 1 << 22)
    many = spark.range(300_000).selectExpr("'en' lang", "concat('w', id % 3001, ' v', id) phrase")
    tracemalloc.start()
    table = phrases._bits(many)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    places = {
        (zlib.crc32(b"enw%d" % (i % 3001)) + zlib.crc32(b"env%d" % i) * phrases.WORD_FACTORS[1]) % (1 << 22)
        for i in range(300_000)
    }
    assert set(np.flatnonzero(np.unpackbits(table, bitorder="little")).tolist()) == places
    assert peak < 8 << 20


def test_parts_of_longer_phrases_do_not_settle_scores(spark):
    """Made-up texts: the best three-word phrases all belong to four-word ones with a far lower score."""
    texts = [f"a{i} b{i} c{i} the" for i in range(6)] + ["x y z the", "x", "y", "z", "u v", "u", "u", "v"]
    rows = [(i, "\n".join(texts), "en", None, None) for i in range(10)]
    assert mined(spark, rows, min_count=5, top=3) == expected(rows, 5, 3)


def test_odd_texts(spark):
    rows = [(1, None, None, "x", "y"), (2, "", "en", None, None), (3, "a\tb  a b;a b" * 3, "en", None, None)]
    rows += [(4, "long" * 10_000 + " tail" * 5000, "de", None, None)] * 2 + [(5, " ,. ", "fr", None, None)]
    assert mined(spark, rows, min_count=2) == expected(rows, 2, 2000)
    assert mined(spark, []) == []
