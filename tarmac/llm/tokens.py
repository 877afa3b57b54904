"""Token ids of whole texts, by a tokenizer file of the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

# Spark runs a task on each core already; more threads only take memory. The library reads this when it first encodes.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Bytes of text whose distinct words are encoded together, and texts that are put together from them at a time.
SLICE_BYTES = 16 << 20
SLICE_TEXTS = 500

_MARK = "^"

#: Letters that normalising, as tokenizers do first, turns into a letter each, whatever stands beside them.
_LETTERS = "[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0410-\u044F]+"

_STOPS = ["", ",", "."]


@cache
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes texts without special tokens around them.

    Some tokenizers drop blanks and treat every word alone. For these, each distinct word of many texts is encoded
    once and texts are put together from the words' ids, which are the same ids as for the whole text. Words of letters
    count as one with and without a stop behind them, and in upper and lower case if the tokenizer makes no difference.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._ids(_MARK)
        self.by_word = len(self.mark) == 1 and all(
            self._ids(whole) == [i for word in whole.split() for i in self._ids(word)]
            for whole in ("a b", " a  b ", "a\nb\n\n c", "A^ ^b 'S s", "é ́e, 12 3.")) and all(
            self._ids(word + stop) == self._ids(word) + self._ids(stop) for word in ("ab", "é") for stop in ",.")
        self.any_case = all(self._ids(word) == self._ids(word.lower()) for word in ("A", "The", "WORDS", "École", "Да"))
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        #: Whether an id is the last of its word, if the tokenizer marks these.
        self.closes = suffix and np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(self.tokenizer.get_vocab_size())])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text; a null text is an empty one."""
        texts = texts.fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            some = texts.slice(first, last - first)
            yield from self._from_words(some) if self.by_word else self._from_texts(some)
            first = last

    def _from_texts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for first in range(0, len(texts), SLICE_TEXTS):
            some = texts.slice(first, SLICE_TEXTS).to_pylist()
            yield from (np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False))

    def _from_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        coded, counts = [], []
        for first in range(0, len(texts), SLICE_TEXTS):
            split = pc.split_pattern(pc.replace_substring(texts.slice(first, SLICE_TEXTS), "\n", " "), " ")
            coded.append(split.flatten().dictionary_encode())
            counts.append(pc.list_value_length(split).to_numpy())
        coded = pa.chunked_array(coded).unify_dictionaries().chunks
        ids, starts, sizes = self._distinct(coded[0].dictionary)
        for words, count in zip(coded, counts, strict=True):
            which = words.indices.to_numpy()
            own = ids[_ranges(starts[which], sizes[which])]
            ends = np.concatenate([[0], np.cumsum(sizes[which])])[np.concatenate([[0], np.cumsum(count)])].tolist()
            yield from (own[start:end] for start, end in pairwise(ends))

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids in a row, and where in it those of each word start and how many they are."""
        letters = pc.match_substring_regex(words, f"^{_LETTERS}[,.]?$")
        bare = pc.utf8_rtrim(words, ",.")
        bare = pc.if_else(letters, pc.utf8_lower(bare) if self.any_case else bare, words).dictionary_encode()
        ids, starts, sizes = self._encode_words(pa.concat_arrays([bare.dictionary, pa.array(_STOPS, words.type)]))
        stop = sum(k * pc.and_(letters, pc.ends_with(words, _STOPS[k])).to_numpy(zero_copy_only=False) for k in (1, 2))
        parts = np.stack([bare.indices.to_numpy(), len(bare.dictionary) + stop], axis=1)
        ids, sizes = ids[_ranges(starts[parts].reshape(-1), sizes[parts].reshape(-1))], sizes[parts].sum(axis=1)
        return ids, np.cumsum(sizes) - sizes, sizes

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As _distinct(), many words in a row. The last ids of words tell words of letters apart, a mark between them the others."""
        plain = pc.and_(pc.match_substring_regex(words, f"^{_LETTERS}$"), self.closes is not None)
        marked = pc.match_substring(words, _MARK)
        kinds = [m.to_numpy(zero_copy_only=False) for m in (plain, pc.and_not(pc.invert(plain), marked), marked)]
        groups = [words.filter(pa.array(kind)) for kind in kinds]
        pieces, lengths = [], []
        for ids in self._encoded(groups[0], " "):
            lengths.append(np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))
            pieces.append(ids)
        for ids in self._encoded(groups[1], f" {_MARK} "):
            is_mark = np.append(ids, self.mark) == self.mark[0]
            lengths.append(np.diff(np.flatnonzero(is_mark), prepend=-1) - 1)
            pieces.append(ids[~is_mark[:-1]])
        for word in groups[2].to_pylist():
            pieces.append(np.array(self._ids(word), np.uint32))
            lengths.append([len(pieces[-1])])
        order = np.concatenate([np.flatnonzero(kind) for kind in kinds])
        sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[order] = in_order = np.concatenate(lengths)
        starts[order] = np.cumsum(in_order) - in_order
        return np.concatenate(pieces), starts, sizes

    def _encoded(self, words: pa.Array, between: str) -> Iterator[np.ndarray]:
        """Ids of 500 words at a time."""
        for first in range(0, len(words), 500):
            text = between.join(words.slice(first, 500).to_pylist())
            encoded, = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            yield np.array(encoded.ids, np.uint32)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places start, start + 1, ... of each range, one range after the other."""
    places = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    places += np.arange(len(places))
    return places
