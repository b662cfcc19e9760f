"""Stupid-backoff scores of all documents against the rest of the corpus.

Documents are dealt into blocks of a few megabytes of text. Each block lists its
distinct n-grams with their counts, cut by ranges of their hash into shards. A
shard's count table is the sum of those lists. Joined back to them, it gives every
block the corpus counts of its own n-grams, in the order in which it listed them;
with these its documents are scored. Counts leave out the document that is scored, which would otherwise
always find its own n-grams.

Lists travel as packed numbers. There are at most as many of them as blocks times
shards, and never more than n-grams.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalake.llm.staging import text_or_empty

ORDER = 3
BACKOFF = 0.4
#: Average text of one block, which a task holds at once.
BLOCK_BYTES = 8 << 20
LISTED = "block bigint, shard bigint, grams binary, counts binary"
COUNTED = "block bigint, shard bigint, counts binary"


class _WordHashes(dict):
    """Hashes of words, worked out once per distinct word; one is made per block and dropped with it."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def hash_bits(corpus_words: int) -> int:
    """Bits at which an n-gram meets another one's hash with a chance below one in a million."""
    return min(64, corpus_words.bit_length() + 21)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers with their bytes grouped by place, so that alike high bytes compress away."""
    places = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(places, 1)


def unpack(data: bytes) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).reshape(-1).view("<u8")


def pack_sorted(grams: np.ndarray) -> bytes:
    return pack(np.diff(grams, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def block_grams(texts: pd.Series, order: int, bits: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """All words of a block: their document's number, their place in it, and the n-grams that end with them.

    There is one array of n-gram hashes for each length up to ``order``; only
    those at a place of at least their length less one lie within a document.
    A-Z is lower-cased and words are separated by ASCII white space.
    """
    hashes, words = _WordHashes(), []
    for text in texts:
        found = text.encode().lower().split()
        words.append(np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found)))
    first, lengths = np.concatenate(words), np.array([len(w) for w in words])
    doc = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = [first]
    for _ in range(1, order):
        longer = first.copy()
        longer[1:] += grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15)
        grams.append(longer ^ (longer >> np.uint64(32)))
    return doc, place, [g >> np.uint64(64 - bits) for g in grams]


def distinct_grams(place: np.ndarray, found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A block's n-grams in ascending order of their hash, and their counts."""
    return np.unique(np.concatenate([g[place >= n] for n, g in enumerate(found)]), return_counts=True)


def block_counts(docs: pd.DataFrame, order: int, bits: int, shards: int) -> pd.DataFrame:
    """A block's distinct n-grams with their counts, one row per shard."""
    _, place, found = block_grams(docs["text"], order, bits)
    grams, counts = distinct_grams(place, found)
    at = np.searchsorted(grams, np.array([(s << bits) // shards for s in range(1, shards)], np.uint64))
    parts = zip(np.split(grams, at), np.split(counts, at))
    rows = [(docs["block"].iloc[0], s, pack_sorted(g), pack(c)) for s, (g, c) in enumerate(parts) if len(g)]
    return pd.DataFrame(rows, columns=["block", "shard", "grams", "counts"])


def corpus_counts(shard: pd.DataFrame) -> pd.DataFrame:
    """The counts in all blocks together of the n-grams of each list, in its order."""
    grams = [unpack_sorted(g) for g in shard["grams"]]
    ends = np.cumsum([len(g) for g in grams])[:-1]
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(at, np.concatenate([unpack(c) for c in shard["counts"]])).astype(np.int64)[at]
    return shard[["block", "shard"]].assign(counts=[pack(t) for t in np.split(totals, ends)])


def _seen_elsewhere(own: np.ndarray, doc: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often other documents have each n-gram; ``doc`` ascends, and the sorted ``grams`` hold all of them."""
    order = np.argsort(own, kind="stable")  # by n-gram, then by document
    own, doc = own[order], doc[order]
    starts = np.flatnonzero(np.r_[len(own) > 0, (own[1:] != own[:-1]) | (doc[1:] != doc[:-1])])
    here = np.diff(np.r_[starts, len(own)])
    seen = np.empty(len(own))
    seen[order] = np.repeat(counts[np.searchsorted(grams, own[starts])] - here, here)
    return seen


def backoff_log_scores(
    texts: pd.Series, order: int, bits: int, counts: np.ndarray, corpus_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's number of words and summed log score, given the corpus counts of the block's distinct n-grams."""
    doc, place, found = block_grams(texts, order, bits)
    grams, _ = distinct_grams(place, found)
    words = np.bincount(doc, minlength=len(texts))
    # an unseen word counts as half a sighting
    seen = _seen_elsewhere(found[0], doc, grams, counts)
    score = np.maximum(seen, 0.5) / np.maximum(corpus_words - words, 1)[doc]
    for n in range(1, order):
        context, seen = np.roll(seen, 1), np.zeros(len(doc))
        inside = place >= n
        seen[inside] = _seen_elsewhere(found[n][inside], doc[inside], grams, counts)
        shorter = np.where(inside, BACKOFF, 1.0) * score
        score = np.where(seen > 0, seen / np.maximum(context, 1), shorter)
    return words, np.bincount(doc, np.log(score), len(texts))


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per document: ``doc_id, n_words, log_score, mean_log_score``.

    The log scores of all words are summed; higher means more like the other
    documents. An n-gram that no other document has backs off to the shorter
    one at a factor of 0.4. Null text counts as empty; documents without words
    have a sum of 0 and no mean. Repeated rows are documents of their own and
    rows without an id are scored like any other. An empty table gives an empty
    result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    words = F.size(F.filter(F.split("text", r"\s+"), lambda w: w != ""))
    size = texts.agg(F.sum(words).alias("words"), F.sum(F.octet_length("text")).alias("bytes")).first()
    corpus_words = size["words"] or 0
    bits = hash_bits(corpus_words)
    blocks = 1 + (size["bytes"] or 0) // BLOCK_BYTES
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def count(docs: pd.DataFrame) -> pd.DataFrame:
        return block_counts(docs, order, bits, blocks)

    def score(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("shard")  # shards are ranges of the hashes
        counts = np.concatenate([np.empty(0, np.int64), *(unpack(c).astype(np.int64) for c in known["counts"])])
        words, scores = backoff_log_scores(docs["text"], order, bits, counts, corpus_words)
        doc_ids = docs["doc_id"].astype("Int64").to_numpy()
        return pd.DataFrame({"doc_id": doc_ids, "n_words": words, "log_score": scores})

    by_block = texts.groupBy("block")
    counted = by_block.applyInPandas(count, LISTED).groupBy("shard").applyInPandas(corpus_counts, COUNTED)
    schema = "doc_id bigint, n_words bigint, log_score double"
    scored = by_block.cogroup(counted.groupBy("block")).applyInPandas(score, schema)
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.withColumn("mean_log_score", mean)
