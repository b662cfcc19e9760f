"""License notices found by template markup compiled into token automata.

A template is license wording in which ``[...]`` encloses optional text and
``<n>`` stands for up to n replaceable words (names, years). It is compiled into
an automaton over words. A notice is accepted when its words run through the
automaton, so mandatory wording must match exactly while punctuation, line
breaks and letter case do not matter.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from vitalake.llm.staging import text_or_empty

#: Phrases that are looked for as they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License notices by label.
TEMPLATES = {
    "mit": [
        "[Released | Licensed] under the [terms of the] MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ],
    "apache-2.0": ["Licensed under the Apache License, [Version] 2.0"],
    "gpl-3.0": [
        "is licensed under the [terms of the] GNU General Public License, [either] version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ],
    "gpl-2.0": [
        "is licensed under the [terms of the] GNU General Public License, [either] version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License",
    ],
    "cc-by-4.0": ["licensed under [a] CC BY 4.0", "under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["licensed under [a] CC BY-NC 4.0"],
    "cc-by-sa-4.0": ["licensed under [a] CC BY-SA 4.0"],
    "copyright-reserved": ["Copyright [c] <8> All rights reserved"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
}

_SEPARATORS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: str) -> list[bytes]:
    """Lower-cases A-Z and takes runs of ASCII letters, digits and all non-ASCII characters."""
    return text.encode().translate(_SEPARATORS).split()


class Template:
    """An automaton over words: per state the words it accepts, whether any word passes, and free moves."""

    def __init__(self, markup: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.any_word: dict[int, int] = {}
        self.free: dict[int, list[int]] = {}
        runs: list[list[bytes]] = [[]]
        opened: list[tuple[int, list[int]]] = []
        for part in re.findall(r"<\d+>|[\[\]|]|[^<>\[\]|]+", markup):
            state = len(self.steps) - 1
            if part == "[":
                opened.append((state, []))
            elif part == "|":  # the alternatives start at the same state and end together
                opened[-1][1].append(state)
                self.steps.append({})
                self.free.setdefault(opened[-1][0], []).append(state + 1)
            elif part == "]":
                start, ends = opened.pop()
                self.steps.append({})
                for end in (start, state, *ends):
                    self.free.setdefault(end, []).append(state + 1)
            elif part[0] == "<":
                for _ in range(int(part[1:-1])):
                    self.any_word[len(self.steps) - 1] = len(self.steps)
                    self.steps.append({})
                for at in range(state, len(self.steps) - 1):
                    self.free.setdefault(at, []).append(len(self.steps) - 1)
            else:
                for word in words_of(part):
                    self.steps[-1][word] = len(self.steps)
                    self.steps.append({})
                if not opened:
                    runs[-1] += words_of(part)
                    continue
            runs.append([])
        self.final = len(self.steps) - 1
        #: The longest mandatory run of words; a text without it cannot match.
        self.anchor = b" %s " % b" ".join(max(runs, key=lambda r: sum(map(len, r))))
        self.first = {w for s in self._closed({0}) for w in self.steps[s]}

    def _closed(self, states: set[int]) -> set[int]:
        left = list(states)
        while left:
            for state in self.free.get(left.pop(), ()):
                if state not in states:
                    states.add(state)
                    left.append(state)
        return states

    def matches(self, words: list[bytes], joined: bytes) -> bool:
        """Whether the wording stands anywhere in ``words``; ``joined`` has them between spaces."""
        if self.anchor not in joined:
            return False
        live: set[int] = set()
        for word in words:
            if word in self.first:
                live |= self._closed({0})
            if live:
                live = {self.steps[s][word] for s in live if word in self.steps[s]} | {
                    self.any_word[s] for s in live if s in self.any_word
                }
                live = self._closed(live)
                if self.final in live:
                    return True
        return False


@functools.lru_cache(maxsize=1)
def _templates() -> list[tuple[str, Template]]:
    return [(label, Template(markup)) for label, many in TEMPLATES.items() for markup in many]


def scan_text(text: str) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = words_of(text)
    joined = b" %s " % b" ".join(words)
    places, base = [], set()
    for phrase, label in PHRASES.items():
        sought = b" %s " % phrase.encode()
        at = joined.find(sought)
        while at >= 0:
            places.append(joined.count(b" ", 0, at))
            base.add(label)
            at = joined.find(sought, at + 1)
    full = {label for label, template in _templates() if template.matches(words, joined)}
    score = 1.0 if full else 0.5 if base else 0.0
    labels = ",".join(sorted(base | full))
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), labels, score


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the license notices in its whole text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``. The base columns tell of the fixed phrases: how many places, the
    smallest and largest start (words count from 0; null without a place) and
    their labels. ``labels`` adds those of accepted templates. The score is 1 for
    an accepted template, 0.5 for phrases alone and 0 otherwise. Null text counts
    as empty; labels are then empty strings. Repeated rows and rows without an
    id each get a row.
    """
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame(map(scan_text, batch["text"]), columns=columns)
            found.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    schema = (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(scan, schema)
