import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitalake.llm import tokens
from vitalake.llm.packing import cutting_patterns, pack_documents
from vitalake.llm.records import frame, read_records, record_digests, unframe, write_records
from vitalake.llm.tokens import TextEncoder, tokenizer_file
from vitalake.sources.tables import new_work_dir

SCHEMA = "text string, doc_id bigint, start string, ids int"
TEXTS = [
    "one two  three", "", None, " lead", "trail ", "a\n\nb c\n d", "x  y z", "It's 12,5 %!! <|endoftext|> ok",
    "\0 nul \0", "naïve café 你好 \U0001f600 it", "tab\tand \x1cseparator", "word " * 30_000 + "end",
]  # made-up texts that mix scripts, white space and control characters


def _expected(end):
    t = Tokenizer.from_file(tokenizer_file())
    return [t.encode(x or "", add_special_tokens=False).ids + [end] for x in TEXTS]


def test_word_lookup_equals_whole_text_encoding():
    encoder = TextEncoder(tokenizer_file())
    for text, ids in zip(TEXTS, _expected(0)):
        assert encoder.encode(text or "").tolist() == ids[:-1], text


def test_many_texts_are_encoded_like_each_alone(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    monkeypatch.setattr(tokens, "_TEXT_AT_ONCE", 2000)
    signs = [*"  ab1é.,'$\n\t\r\u00a0\u0085\u3000\u2003\x1c\0\u00b2\u0301“你", " the", "it's", "\n\n", "<|endoftext|>"]
    choose = random.Random(1).choices  # made-up texts of random signs
    texts = ["".join(choose(signs, k=i % 30)) for i in range(5000)]
    whole = Tokenizer.from_file(tokenizer_file()).encode_batch(texts, add_special_tokens=False)
    encoder = TextEncoder(tokenizer_file())
    for text, ids, expected in zip(texts, encoder.encode_all(texts), whole, strict=True):
        assert ids.tolist() == expected.ids, text


def test_each_word_is_encoded_once_whatever_follows_it():
    encoder, encoded = TextEncoder(tokenizer_file()), []
    encode = encoder._encode_whole
    encoder._encode_whole = lambda text: encoded.append(text) or encode(text)
    list(encoder.encode_all(["a lantern, a lantern.\nA lantern!"] * 3))
    list(encoder.encode_all(["the lantern; a lantern?"]))
    assert "".join(encoded).count("lantern") == 1


def test_record_frame_round_trip_and_damage():
    record = frame(b"payload")
    assert unframe(record) == b"payload"
    for i in (0, 9, 14, len(record) - 1):
        damaged = bytearray(record)
        damaged[i] ^= 1
        with pytest.raises(ValueError):
            unframe(bytes(damaged))


def test_records_read_back_in_order(spark):
    rows = [(x, i, "s", None) for i, x in enumerate(TEXTS)]
    folder = new_work_dir(spark, "test_records")
    index = write_records(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3), folder, end_id=2)
    got = sorted(map(tuple, record_digests(read_records(index)).collect()))
    start = 0
    for (doc_id, first, n, crc), ids in zip(got, _expected(2), strict=True):
        assert (first, n, crc) == (start, len(ids), zlib.crc32(np.array(ids, "<u4"))), doc_id
        start += n
    shuffled = read_records(index.orderBy("size")).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in shuffled} == dict(enumerate(_expected(2)))


def test_records_of_odd_tables(spark):
    empty = write_records(spark.createDataFrame([], SCHEMA), new_work_dir(spark, "test_records"), end_id=2)
    assert read_records(empty).count() == 0
    odd = spark.createDataFrame([("a", None, "", 1), ("a", 1, "", 1), ("a", 1, "", 1)], SCHEMA)
    got = record_digests(read_records(write_records(odd, new_work_dir(spark, "test_records"), end_id=2))).collect()
    assert sorted(r.start for r in got) == [0, 2, 4]


def _check_packing(rows, ids_of, capacity):
    sequences, pieces = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2").tolist()
        assert len(ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, ids))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    for doc_id, ids in ids_of.items():
        assert [x for _, p in sorted(pieces[doc_id]) for x in p] == ids
    return len(sequences)


def test_packing_holds_every_id_once(spark):
    docs = spark.createDataFrame([(x, i, "s", None) for i, x in enumerate(TEXTS)], SCHEMA).repartition(3)
    _check_packing(pack_documents(docs, end_id=1).collect(), dict(enumerate(_expected(1))), 2048)
    assert pack_documents(spark.createDataFrame([], SCHEMA), end_id=1).count() == 0


def test_packing_wastes_little(spark):
    rng = np.random.default_rng(1)
    docs = spark.createDataFrame(
        [("a " * int(n), i, None, None) for i, n in enumerate(rng.integers(1, 3000, 1500))], SCHEMA
    )
    rows = pack_documents(docs, end_id=1).collect()
    used = sum(r.length for r in rows)
    assert used / (2048 * len({r.sequence_id for r in rows})) > 0.98


def test_patterns_meet_demand_exactly():
    sizes, demand = np.array([3, 5, 7, 10]), np.array([101, 40, 33, 9])
    plan = cutting_patterns(sizes, demand, 10)
    assert (sum(n * c for n, c in plan) == demand).all()
    assert all((c * sizes).sum() <= 10 for _, c in plan)
    assert sum(n for n, _ in plan) <= -(-(demand * sizes).sum() // 10) + 8
