from collections import Counter

import pytest

from vitalake.llm.mixing import CYCLE_SLOTS, block_slot, cycle_quotas, mix_sources, mixed_documents, mixing_phases

SCHEMA = "doc_id bigint, source string, text string, mix_n int"


def _docs(spark, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i, source, f"text {i}", None))
            i += 1
    return spark.createDataFrame(rows, SCHEMA)


def test_deviation_stays_below_one_block(spark):
    weights = {"a": 0.5, "b": 0.3, "c": 0.13, "d": 0.07}
    docs = _docs(spark, {"a": 500, "b": 300, "c": 130, "d": 70})
    order = [r.source for r in mix_sources(docs, weights, cycle_slots=100, block_docs=1).orderBy("mix_position").collect()]
    taken = Counter()
    for t, source in enumerate(order, 1):
        taken[source] += 1
        assert all(abs(taken[s] - w * t) < 1 for s, w in weights.items()), t


def test_every_row_is_placed_once_when_sources_run_out(spark):
    docs = _docs(spark, {"a": 400, None: 33, "": 2, "b": 57})
    placed = mix_sources(docs, {"b": 5.0, "a": 1.0, "none": 3.0}, cycle_slots=10, block_docs=4).collect()
    assert sorted(r.doc_id for r in placed) == list(range(492))
    assert len({r.mix_position for r in placed}) == 492
    first = Counter(r.source for r in sorted(placed, key=lambda r: r.mix_position)[:60])
    assert first["b"] > first["a"]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", "t", 1)] * 5 + [(None, None, None, None)] * 3
    placed = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len({r.mix_position for r in placed}) == 8


def test_sorted_documents_keep_their_columns(spark):
    docs = _docs(spark, {"a": 20, "b": 5})
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, docs.collect()))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("slots", [3, 10, 1000])
def test_phases_cover_all_blocks(slots):
    blocks, weights = {"a": 1000, "b": 7, "c": 1}, {"a": 1, "b": 2, "c": 0.001}
    phases = mixing_phases(blocks, weights, slots)
    placed = Counter()
    for p in phases:
        for s in p["sources"]:
            assert s["first"] == placed[s["source"]]
            placed[s["source"]] = s["last"]
    assert placed == blocks
    assert min(cycle_quotas(weights, slots).values()) >= 1


@pytest.mark.parametrize(
    "blocks",
    [
        {"large": 209, **{f"s{i:02}": 22 for i in range(19)}},
        {"a": 5000, "b": 5000, "c": 5000},
        {f"s{i:04}": 3 + i % 2 * 5 for i in range(1200)},
    ],
)
def test_shares_hold_until_the_first_source_runs_out(blocks):
    weights = {s: n**0.5 for s, n in blocks.items()}
    total, phase = sum(weights.values()), mixing_phases(blocks, weights, CYCLE_SLOTS)[0]
    order = sorted((block_slot(k, s["path"]), s["source"]) for s in phase["sources"] for k in range(s["last"]))
    assert [slot for slot, _ in order] == list(range(len(order)))
    assert any(s["last"] == blocks[s["source"]] for s in phase["sources"])
    taken = Counter()
    for slot, source in order:
        assert abs(taken[source] - weights[source] / total * slot) < 1.1
        taken[source] += 1
        assert abs(taken[source] - weights[source] / total * (slot + 1)) < 1.1


def test_columns_with_clashing_names_and_maps(spark):
    docs = spark.range(100).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'a', 'b') source", "'own' mix_position", "id mix_block", "map('id', id) tags"
    )
    rows = mixed_documents(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(100))
    assert all(r.mix_position == "own" and r.mix_block == r.doc_id == r.tags["id"] for r in rows)
    mixed = mix_sources(docs)
    assert mixed.columns == ["doc_id", "source", "tags", "mix_block", "mix_position"]
    assert mixed.select("mix_position").distinct().count() == 100
