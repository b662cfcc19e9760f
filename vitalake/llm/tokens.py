"""Token ids of whole texts, as little-endian arrays in binary columns."""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_REMEMBERED_WORDS = 500_000
_WORDS_AT_ONCE = 1000
_TEXT_AT_ONCE = 4_000_000  # characters; a longer text is encoded alone
_SPACE_BYTE = "\u0120"  # how byte-level vocabularies write a space

_CODES = np.arange(256)
_ASCII_VISIBLE = (_CODES > 32) & (_CODES < 127)
# First bytes of visible characters. Those that begin white space outside ASCII as well are left out.
_VISIBLE = _ASCII_VISIBLE | (_CODES > 127) & ~np.isin(_CODES, [0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.array([chr(code).isalpha() and code < 128 for code in _CODES])
_SIGN = ~_LETTER & (_CODES < 128) & (_CODES != 32)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _words(joined: bytes, ends: np.ndarray) -> pa.Array:
    """Texts that lie one after the other, cut where no token can reach across."""
    codes = np.frombuffer(joined, np.uint8)
    before, here = codes[:-1], codes[1:]
    cut = np.zeros(len(codes) + 1, bool)
    cut[:-2] = (before == 32) & _VISIBLE[here]  # a word takes the space before it
    cut[1:-1] |= _LETTER[before] & _SIGN[here]
    cut[2:-1] |= _ASCII_VISIBLE[before[:-1]] & (here[:-1] == 10) & _VISIBLE[here[1:]]  # after a single line end
    cut[0] = cut[ends] = True
    opens = np.flatnonzero(cut)
    return pa.Array.from_buffers(pa.large_binary(), len(opens) - 1, [None, pa.py_buffer(opens), pa.py_buffer(joined)])


class TextEncoder:
    """Encodes texts word by word, each distinct word once.

    Byte-level BPE with the usual pre-tokenization never merges across some
    places, so texts can be cut there and their words looked up, many texts at
    once. New words are encoded in long runs and cut where a token opens with a
    space. A text with the string of an added token, such as an end mark, is
    encoded in one piece.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 65536 else "<u4")
        self.opens_word = np.array([self.tokenizer.id_to_token(i).startswith(_SPACE_BYTE) for i in range(size)])
        # the words known so far, and the ids of word i: ids[starts[i] : starts[i + 1]]
        self.words = pa.array([], pa.large_binary())
        self.ids, self.starts = np.array([], self.dtype), np.zeros(1, np.int64)

    def _encode_whole(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(found, self.dtype)

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Adds words that are not known yet; returns their numbers."""
        opened = pc.starts_with(new, b" ").to_numpy(zero_copy_only=False)
        plain = opened & (pc.count_substring(new, b" ").to_numpy() == 1)
        order = np.r_[np.flatnonzero(plain), np.flatnonzero(~plain)]
        new, n_plain = new.take(pa.array(order)), int(plain.sum())
        ids, starts, at = [self.ids], [self.starts], len(self.ids)
        for first in range(0, n_plain, _WORDS_AT_ONCE):
            run = new[first : min(first + _WORDS_AT_ONCE, n_plain)]
            ids.append(self._encode_whole(b"".join(run.to_pylist()).decode()))
            opens = np.flatnonzero(self.opens_word[ids[-1]])
            if len(opens) != len(run):
                raise ValueError("the tokenizer merges words")
            starts.append(np.r_[opens[1:], len(ids[-1])] + at)
            at += len(ids[-1])
        for word in new[n_plain:].to_pylist():
            ids.append(self._encode_whole(word.decode()))
            at += len(ids[-1])
            starts.append(np.array([at]))
        numbers = np.empty(len(new), np.int64)
        numbers[order] = np.arange(len(new)) + len(self.words)
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.starts = np.concatenate(ids), np.concatenate(starts)
        return numbers

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """The number of each word; new ones are learned."""
        if len(self.words) > _REMEMBERED_WORDS:  # go on with those in use
            used = pc.index_in(words, self.words).drop_null().unique().to_numpy()
            self.ids, lengths = self._ids_of(used)
            self.words, self.starts = self.words.take(pa.array(used)), np.r_[0, np.cumsum(lengths)]
        found = pc.index_in(words, self.words)
        numbers = found.fill_null(0).to_numpy().copy()
        if found.null_count:
            new = words.filter(found.is_null()).dictionary_encode()
            numbers[found.is_null().to_numpy(zero_copy_only=False)] = self._learn(new.dictionary)[new.indices.to_numpy()]
        return numbers

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words, one word after the other, and how many each has."""
        starts = self.starts[numbers]
        lengths = self.starts[numbers + 1] - starts
        return self.ids[np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)], lengths

    def _encode_together(self, texts: list[str]) -> list[np.ndarray]:
        whole = {i for i, text in enumerate(texts) if any(mark in text for mark in self.marks)}
        data = [b"" if i in whole else text.encode() for i, text in enumerate(texts)]
        ends, joined = np.cumsum([len(d) for d in data]), b"".join(data)
        words = _words(joined, ends)
        ids, lengths = self._ids_of(self._numbers(words))
        opens = np.frombuffer(words.buffers()[1], np.int64)
        found = np.split(ids, np.r_[0, np.cumsum(lengths)][np.searchsorted(opens, ends[:-1])])
        return [self._encode_whole(texts[i]) if i in whole else own for i, own in enumerate(found)]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text; faster than one text at a time."""
        group, size = [], 0
        for text in texts:
            if group and size + len(text) > _TEXT_AT_ONCE:
                yield from self._encode_together(group)
                group, size = [], 0
            group.append(text)
            size += len(text)
        if group:
            yield from self._encode_together(group)

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, shared by the tasks it runs."""
    return TextEncoder(path)
