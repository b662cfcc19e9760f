import hashlib

from pyspark.sql import functions as F

from vitalake.llm.exact_copies import copy_groups, drop_copies

SCHEMA = "text string, doc_id bigint, keep_id string, lang string"
# Made-up rows: copies, an empty and a null text, a repeated row, a row without id, a long text.
ROWS = [
    ("a b", 1, "x", "en"),
    ("a b", 5, "x", "en"),
    ("a b ", 2, None, None),
    ("", 3, "x", "en"),
    (None, 4, "x", "en"),
    ("q", 7, "x", "en"),
    ("q", 7, "x", "en"),
    ("q", None, "x", "en"),
    ("é" * 200_000, 8, "x", "fr"),
]


def _expected():
    groups = {}
    for text, i, *_ in ROWS:
        groups.setdefault(text or "", []).append(i)
    out, seen = [], set()
    for text, i, *_ in ROWS:
        g = groups[text or ""]
        keep = max(x for x in g if x is not None)
        kept = i == keep and keep not in seen
        seen |= {keep} if kept else set()
        out.append((i, keep, len(g), kept, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def test_groups_match_brute_force(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(map(tuple, copy_groups(docs).collect()), key=str) == _expected()


def test_texts_that_share_a_hash_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    same_hash = lambda text: F.lit(b"0" * 16)
    assert sorted(map(tuple, copy_groups(docs, same_hash).collect()), key=str) == _expected()
    assert drop_copies(docs, same_hash).count() == 5


def test_dropping_keeps_whole_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text and r.text[:3]) for r in kept.collect()} == {
        (5, "a b"), (2, "a b"), (4, None), (7, "q"), (8, "ééé")
    }


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert copy_groups(docs).count() == 0
    assert drop_copies(docs).count() == 0


def test_map_columns_are_kept(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("tags", F.create_map(F.lit("id"), F.col("doc_id")))
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert all(r.tags == {"id": r.doc_id} for r in kept.collect())
