"""Near-duplicate documents by b-bit MinHash and a check on the full shingle sets.

1. Each text becomes its set of hashed word shingles, a MinHash signature of
   which only the low bits are kept, and one key per band of minima. Documents
   with the same set are one class from here on.
2. Classes that share a band are compared by bit counts of their packed
   signatures, corrected for chance agreement of the low bits. Those that may
   be similar enough form candidate clusters.
3. Within a cluster, links are confirmed on the full sets. What leaves a task
   is at most one link per document, tying it to the smallest one it is
   connected with there; pairs are never written out.

Bands and clusters of any size are cut into blocks, and every two blocks meet
in a task of their own, so no task holds more than two blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.blocks import meeting_blocks, per_cell
from vitalake.llm.components import connected_components
from vitalake.llm.staging import staged, text_or_empty

MINIMA = 192
LOW_BITS = 4
MISSED_LINKS = 1e-6
SIGNATURE_BLOCK = 4096
TEXT_BLOCK = 512
# Workers keep these hashes for later tasks, so they are few: a word is hashed again in no time.
REMEMBERED_WORDS = 100_000
_ODD = np.random.default_rng(20240229).integers(0, 2**63, MINIMA, np.uint64) * 2 + 1


def band_rows(share: float) -> int:
    """Most minima per band that let links at ``share`` slip with a chance below one in a million."""
    return max(r for r in range(1, 13) if r == 1 or (1 - share**r) ** (MINIMA // r) < MISSED_LINKS)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    A-Z is lower-cased and words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    found = text.encode().lower().split()
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    size = min(words, len(hashes))
    if not size:
        return hashes
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(MINIMA, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, np.multiply.outer(_ODD, shingles[i : i + 1024]).min(axis=1), out=least)
    return least


def packed_low_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima as bit planes: 64-bit words, one row per plane."""
    high = least >> np.uint64(40)  # low bits of an odd multiple repeat those of the shingle
    planes = (high[None, :] >> np.arange(LOW_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8), axis=1).view(np.uint64)


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of every left and right signature (n, planes, words) from counts of equal minima."""
    differ = np.zeros((len(left), len(right), left.shape[2]), np.uint64)
    for plane in range(LOW_BITS):
        differ |= left[:, None, plane] ^ right[None, :, plane]
    equal = 1 - np.bitwise_count(differ).sum(axis=2) / MINIMA
    chance = 0.5**LOW_BITS
    return (equal - chance) / (1 - chance)


def _least_estimate(share: float) -> float:
    """Five standard deviations below ``share``."""
    return share - 5 * (share * (1 - share) / MINIMA) ** 0.5


def _stars(ids: np.ndarray, signatures: np.ndarray, share: float, linked: Callable[[int, int], bool]):
    """Ties each row to the smallest id it is connected with; likely links are tried first.

    Pairs that are connected already are not compared again.
    """
    root = np.arange(len(ids))
    lefts, rights, scores = [], [], []
    for i in range(0, len(ids), 256):
        score = estimated_similarity(signatures[i : i + 256], signatures[i:])
        a, b = np.nonzero(np.triu(score >= _least_estimate(share), 1))
        lefts.append(a + i), rights.append(b + i), scores.append(score[a, b])
    order = np.argsort(-np.concatenate(scores), kind="stable")
    lefts, rights = np.concatenate(lefts)[order], np.concatenate(rights)[order]
    at, step = 0, 64
    while at < len(lefts):
        for a, b in zip(lefts[at : at + step].tolist(), rights[at : at + step].tolist()):
            if root[a] != root[b] and linked(a, b):
                root[root == root[b]] = root[a]
        at += step
        open_pairs = root[lefts[at:]] != root[rights[at:]]
        lefts, rights, at, step = lefts[at:][open_pairs], rights[at:][open_pairs], 0, step * 2
    smallest = pd.Series(ids).groupby(root).transform("min").to_numpy()
    return ids[smallest != ids], smallest[smallest != ids]


def sketches(docs: DataFrame, words: int, share: float) -> DataFrame:
    """``doc_id, n_shingles, set_hash, bands, signature`` of every document."""
    rows = band_rows(share)
    bands = MINIMA // rows

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                least = minima(shingles)
                keys = np.arange(bands, dtype=np.uint64)
                for column in least[: bands * rows].reshape(bands, rows).T:
                    keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
                    keys ^= keys >> np.uint64(31)
                digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                out.append((len(shingles), digest, keys.view(np.int64), packed_low_bits(least).tobytes()))
            frame = pd.DataFrame(out, columns=["n_shingles", "set_hash", "bands", "signature"])
            frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield frame

    schema = "doc_id bigint, n_shingles bigint, set_hash binary, bands array<bigint>, signature binary"
    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(sketch, schema)


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), LOW_BITS, -1)


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with its group: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their shingle sets share at least ``percent``
    of their union. ``component_id`` is the smallest id reachable by links and
    that document is kept. Null text counts as empty; documents without words
    are linked with nothing. Rows that repeat an id are one document, linked
    wherever one of its texts is; each gets its row. Rows without an id stay
    by themselves. An empty table gives an empty result.
    """
    share = percent / 100
    table = staged(sketches(docs, words, share), "sketches")
    known = table.where("doc_id is not null and n_shingles > 0")
    classes = known.groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature")
    )
    classes = staged(classes, "classes")

    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    cells = meeting_blocks(banded, "band", "doc_id", SIGNATURE_BLOCK).distinct()

    def likely(rows: pd.DataFrame):
        return _stars(rows["doc_id"].to_numpy(), _signatures(rows["signature"]), share, lambda a, b: True)

    near = per_cell(cells.join(classes.select("doc_id", "signature"), "doc_id"), likely)
    clusters = connected_components(near)
    members = clusters.unionByName(
        clusters.select(F.col("component_id").alias("id"), "component_id").distinct()
    ).select(F.col("id").alias("doc_id"), F.col("component_id").alias("cluster"))
    # The clusters grow with the documents, so this join is a shuffle at every size.
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(members.hint("merge"), "doc_id")

    def confirmed(rows: pd.DataFrame):
        sets = [shingle_set(text, words) for text in rows["text"]]
        signatures = np.stack([packed_low_bits(minima(s)) for s in sets])

        def linked(a: int, b: int) -> bool:
            total = len(sets[a]) + len(sets[b])
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            return 100 * shared >= percent * (total - shared) > 0

        return _stars(rows["doc_id"].to_numpy(), signatures, share, linked)

    links = per_cell(meeting_blocks(staged(texts, "clustered_texts"), "cluster", "doc_id", TEXT_BLOCK), confirmed)
    same_set = known.join(classes.select("set_hash", F.col("doc_id").alias("b")), "set_hash").where("doc_id <> b")
    groups = connected_components(links.unionByName(same_set.select(F.col("doc_id").alias("a"), "b")))
    component = F.coalesce("component_id", "doc_id")
    return table.join(groups, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies, in the columns of ``docs``: the smallest id of each group stays."""
    dropped = near_copy_groups(docs, words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
