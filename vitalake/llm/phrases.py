"""Phrases whose words occur together far more often than apart, for each language.

Phrases grow word by word, best first. What is known about a beginning limits
the score of everything that starts with it: no longer phrase is more frequent,
and its first part is as frequent as before. The same holds for ends. Each pass
over the corpus therefore extends only phrases that can still reach the scores
already settled, and leading phrases, to see whether they are mere parts of
longer ones. The last pass settles every score down to the last rank, ties
included.

Tasks count the phrases of their texts as numbers and send one row per
different phrase. Which phrases a pass extends is sent to the tasks as a table
of bits of fixed size: two phrases on one bit only cause needless counting.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.staging import staged, text_or_empty

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
# A phrase is part of a longer one that has at least this share of its occurrences, in percent.
PART_OF = 80
SCORE_SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"

BREAK = b"\xff"  # never occurs in UTF-8
LETTERS = bytes(range(65, 91))
PREPARE = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t" + LETTERS, BREAK * 10 + b" " + LETTERS.lower())

FILTER_BITS = 1 << 27
# Tasks pack the table of bits in parts of this size.
PART_BYTES = 1 << 17
WORD_FACTORS = (1, 134_217_757, 198_491_317)
SLICE_BYTES = 1 << 21
# A task holds about this many words as numbers before it counts them.
WORDS_AT_ONCE = 1 << 22
ROWS_AT_ONCE = 50_000


def phrase_scores(
    docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, words_at_once: int = WORDS_AT_ONCE
) -> DataFrame:
    """The first ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut
    and ``n`` all words of the language. Texts are taken whole, a null text is
    empty, a null language is ``und`` and repeated rows count each time.
    A language without a phrase of ``min_count`` occurrences has no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text_or_empty().alias("text"))
    words = _count(texts, 1, min_count, {}, words_at_once)
    totals = words.where("phrase is null").select("lang", F.col("a").alias("n"))
    counts = words.where("phrase is not null")
    pairs = _count(texts, 2, min_count, {"words": _bits(counts)}, words_at_once)
    pair_bits = _bits(pairs)
    counts = counts.unionByName(pairs)
    scored = newest = _scored(pairs, counts)
    known = scored.join(_neighbours(pairs), ["lang", "phrase"], "left")
    for length in range(3, MAX_WORDS + 1):
        floor = _settled_score(known, top)
        leading = newest.join(floor, "lang", "left").where(
            F.greatest("bound", "score") >= F.coalesce("floor", F.lit(0))
        )
        wanted = {"pairs": pair_bits, "wanted": _bits(leading)}
        longer = _count(texts, length, min_count, wanted, words_at_once)
        counts = counts.unionByName(longer)
        newest = _scored(longer, counts)
        scored = scored.unionByName(newest)
        extensions = _extensions(counts)
        if length < MAX_WORDS:  # the next pass counts the extensions of the newest phrases
            extensions = extensions.unionByName(_neighbours(longer))
        known = scored.join(extensions, ["lang", "phrase"], "left")
    survivors = _surviving(known)
    survivors = survivors.join(_settled_score(survivors, top), "lang", "left").where(
        F.col("score") >= F.coalesce("floor", F.lit(0))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = survivors.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _part(first: int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def _ratio(part: str, whole: Column) -> Column:
    """``floor(SCORE_SCALE * part / whole)`` in exact arithmetic."""
    product = F.col(part).cast("decimal(20,0)") * F.lit(SCORE_SCALE).cast("decimal(8,0)")
    return ((product - product % whole) / whole).cast("long")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` by the weakest cut, and the ``bound`` on scores of phrases
    that start or end with it."""
    length = F.size(F.split("phrase", " "))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    cuts = cuts.withColumns({"first": _part(1, F.col("cut")), "rest": _part(F.col("cut") + 1, length - F.col("cut"))})
    firsts, rests = (
        counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
        for part, name in (("first", "l"), ("rest", "r"))
    )
    cuts = cuts.join(firsts, ["lang", "first"], "left").join(rests, ["lang", "rest"], "left")
    # a part that no pass had to count leaves the phrase below the settled scores
    score = F.coalesce(_ratio("a", F.col("l") + F.col("r")), F.lit(-1))
    start, end = (F.min(F.coalesce(_ratio("a", F.col(part) + F.col("a")), F.lit(-1))) for part in ("l", "r"))
    best = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"), F.greatest(start, end).alias("bound")
    )
    return staged(best.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score", "bound"), "phrases")


def _extensions(counts: DataFrame) -> DataFrame:
    """The count of each phrase's most frequent extension by one word on either side."""
    length = F.size(F.split("phrase", " "))
    longer = counts.where(length > 2)
    inner = F.explode(F.array(_part(1, length - 1), _part(2, length - 1)))
    return longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))


def _neighbours(phrases: DataFrame) -> DataFrame:
    """The most that an extension of each phrase can count: those of the same length that overlap with all but one word.

    An overlapping phrase that no pass had to count would only limit phrases below the settled scores.
    """
    shorter = F.size(F.split("phrase", " ")) - 1
    start, end = _part(1, shorter), _part(2, shorter)
    after = phrases.groupBy("lang", start.alias("end")).agg(F.max("a").alias("after"))
    before = phrases.groupBy("lang", end.alias("start")).agg(F.max("a").alias("before"))
    ends = phrases.select("lang", "phrase", start.alias("start"), end.alias("end"))
    both = ends.join(after, ["lang", "end"], "left").join(before, ["lang", "start"], "left")
    return both.select("lang", "phrase", F.greatest("after", "before").alias("longer"))


def _surviving(known: DataFrame) -> DataFrame:
    """Phrases that are not part of a longer one; ``longer`` counts the most frequent extension."""
    return known.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * PART_OF))


def _settled_score(known: DataFrame, top: int) -> DataFrame:
    """The score of rank ``top`` among surviving phrases; languages with fewer have no row."""
    by_score = _surviving(known).groupBy("lang", "score").agg(F.count("*").alias("phrases"))
    higher = Window.partitionBy("lang").orderBy(F.desc("score"))
    ranks = by_score.withColumn("rank", F.sum("phrases").over(higher)).where(F.col("rank") >= top)
    return ranks.groupBy("lang").agg(F.max("score").alias("floor"))


def _bits(phrases: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits in which those of the given phrases are set."""
    words = F.split("phrase", " ")
    codes = F.transform(words, lambda w: F.crc32(F.concat("lang", w)))
    factors = F.array(*[F.lit(f).cast("long") for f in WORD_FACTORS])
    products = F.zip_with(codes, F.slice(factors, 1, F.size(words)), lambda c, f: c * f)
    place = F.aggregate(products, F.lit(0).cast("long"), lambda total, p: total + p) % FILTER_BITS
    bytes_set = phrases.select(place.alias("place")).groupBy(F.shiftright("place", 3).cast("int").alias("byte"))
    found = bytes_set.agg(F.bit_or(F.pow(F.lit(2), F.col("place") % 8).cast("int")).alias("bits"))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(PART_BYTES, dtype="uint8")
        part[rows["byte"].to_numpy() % PART_BYTES] = rows["bits"].to_numpy(dtype="uint8")
        return pd.DataFrame({"part": [rows["byte"].iloc[0] // PART_BYTES], "bits": [part.tobytes()]})

    parts = found.groupBy(F.expr(f"byte div {PART_BYTES}")).applyInPandas(packed, "part int, bits binary")
    table = np.zeros((FILTER_BITS // 8 // PART_BYTES, PART_BYTES), dtype="uint8")
    for part, bits in parts.collect():  # never more than the table's own size
        table[part] = np.frombuffer(bits, dtype="uint8")
    return table.ravel()


def _count(
    texts: DataFrame, length: int, min_count: int, filters: dict[str, np.ndarray], words_at_once: int
) -> DataFrame:
    """Phrases of ``length`` words that pass the filters and occur ``min_count`` times: ``lang, phrase, a``.

    Single words come with one row per language that counts them all, under a null phrase.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        streams, waiting = {}, 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                stream = streams.get(lang)
                if stream is None:
                    stream = streams[lang] = _Words(lang, length, shared.value)
                for added in stream.read(text):
                    waiting += added
                    if waiting >= words_at_once:
                        for each in streams.values():
                            yield from each.counted()
                        waiting = 0
        for each in streams.values():
            yield from each.counted()

    found = texts.mapInPandas(count, "lang string, phrase string, a long")
    sums = found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return staged(sums.where((F.col("a") >= min_count) | F.col("phrase").isNull()), "phrase_counts")


class _Numbers(dict):
    """Numbers new words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class _Words:
    """The words of one language in one task, as numbers; 0 stands between pieces."""

    def __init__(self, lang: str, length: int, filters: dict[str, np.ndarray]):
        self.lang, self.length, self.filters = lang, length, filters
        self.seed = zlib.crc32(lang.encode())
        self.tail = np.zeros(0, dtype="int32")
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.waiting = _Numbers({BREAK: 0}), []

    def read(self, text: str) -> Iterator[int]:
        """Takes in a text slice by slice and yields how many words and breaks each one added."""
        data = text.encode().translate(PREPARE) + BREAK
        start = 0
        while start < len(data):
            end = start + SLICE_BYTES
            if end < len(data):
                space = max(data.rfind(b" ", start, end), data.rfind(BREAK, start, end))
                end = space + 1 if space >= start else min(
                    place + 1 for place in (data.find(b" ", end), data.find(BREAK, end)) if place >= 0
                )
            found = data[start:end].replace(BREAK, b" \xff ").split()
            codes = np.fromiter(map(self.numbers.__getitem__, found), "int32", len(found))
            self.waiting.append(codes)
            start = end
            yield len(found)

    def counted(self) -> Iterator[pd.DataFrame]:
        """The counts of all phrases read so far; the last words stay for phrases that go on."""
        codes = np.concatenate([self.tail, *self.waiting]) if self.waiting else self.tail
        words, length = list(self.numbers), self.length
        starts = self._places(codes, words)
        keys, beginnings = codes[starts].astype("int64"), []
        for i in range(1, length):
            if i > 1:  # numbered anew, so that four words fit one key
                beginning, keys = np.unique(keys, return_inverse=True)
                beginnings.append(beginning)
            keys = keys * len(words) + codes[starts + i]
        keys, counts = np.unique(keys, return_counts=True)
        names = np.array([w.decode() for w in (b"", *words[1:])], dtype=object)
        for i in range(0, len(keys), ROWS_AT_ONCE):
            phrases = _spelled(keys[i : i + ROWS_AT_ONCE], beginnings, names, length)
            yield pd.DataFrame({"lang": self.lang, "phrase": phrases, "a": counts[i : i + ROWS_AT_ONCE]})
        if length == 1 and len(starts):
            yield pd.DataFrame({"lang": [self.lang], "phrase": [None], "a": [len(starts)]})
        kept = [words[c] for c in codes[len(codes) - min(len(codes), length - 1) :]]
        self._forget()
        self.tail = np.array([self.numbers[w] for w in kept], dtype="int32")

    def _places(self, codes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Where phrases start that lie within one piece and pass the filters."""
        count = max(len(codes) - self.length + 1, 0)
        if not self.filters:
            return np.flatnonzero(codes[:count])
        hashes = np.array([zlib.crc32(w, self.seed) for w in words], dtype="int64")
        if "words" in self.filters:
            known = _is_set(self.filters["words"], hashes % FILTER_BITS)
            known[0] = False
            inside = known[codes]
            return np.flatnonzero(inside[:count] & inside[1 : count + 1])
        inside = codes != 0
        starts = np.flatnonzero(inside[:-1] & inside[1:])
        is_pair = np.zeros(len(codes), dtype=bool)
        is_pair[starts] = _is_set(self.filters["pairs"], _bit(hashes, codes, starts, 2))
        frequent = is_pair[:count].copy()
        for i in range(1, self.length - 1):
            frequent &= is_pair[i : count + i]
        starts = np.flatnonzero(frequent)
        wanted = self.filters["wanted"]
        beginning, end = (_is_set(wanted, _bit(hashes, codes, starts + i, self.length - 1)) for i in (0, 1))
        return starts[beginning | end]


def _spelled(keys: np.ndarray, beginnings: list[np.ndarray], names: np.ndarray, length: int) -> np.ndarray:
    """The phrases behind the keys, taken apart from the last word to the first."""
    if length == 1:
        return names[keys]
    keys, last = np.divmod(keys, len(names))
    if beginnings:
        keys = beginnings[-1][keys]
    return _spelled(keys, beginnings[:-1], names, length - 1) + " " + names[last]


def _bit(hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return sum(hashes[codes[starts + i]] * WORD_FACTORS[i] for i in range(length)) % FILTER_BITS


def _is_set(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 3] >> (places & 7).astype("uint8") & 1).astype(bool)
