"""Encoding whole text columns to token ids, each distinct word once per worker.

For tokenizers that cut texts at white space and drop it, a text's ids are those of its words in
turn. The tokenizers library encodes each word that a worker hasn't met yet; known words are looked
up by hash in sorted arrays that later tasks of the worker reuse.
"""

from __future__ import annotations

from functools import cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

from chronofeat.llm.words import WHITE_SPACE, hash_words

MAX_KNOWN_WORDS = 2_000_000


class _Letters(dict):
    """What the tokenizer's normalizer and pre-tokenizer make of single letters; a blank if no single letter."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        normal = self.tokenizer.normalizer.normalize_str(chr(letter))
        parts = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        self[letter] = out = parts[0] if len(normal) == len(parts) == 1 and normal.isalpha() else " "
        return out


class WordEncoder:
    """Encodes blocks of texts; see ``word_encoder`` for one that is shared within a worker."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if None in split or [p for p, _ in split[1].pre_tokenize_str("aa., b")] != ["aa", ".,", "b"]:
            raise ValueError(f"{tokenizer_file} doesn't cut texts at white space and after letters, or keeps white space")
        self.letters = _Letters(self.tokenizer)
        self.fold = self.tokenizer.normalizer.normalize_str("A") == "a"
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A letter ends a piece before these; the apostrophe may start a piece like 's.
        self.cuts = bytes(b for b in range(33, 127) if not chr(b).isalpha() and chr(b) not in "'" + "".join(self.special))
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The ids of a text without white space."""
        if word.isalpha() and is_normalized("NFC", word):
            piece = word.translate(self.letters)
            if " " not in piece:
                return self._piece(piece)
        if any(t in word for t in self.special):
            return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        word = self.tokenizer.normalizer.normalize_str(word)
        return tuple(i for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word) for i in self._piece(piece))

    def _piece(self, piece: str) -> tuple[int, ...]:
        return tuple([t.id for t in self.tokenizer.model.tokenize(piece)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts, and the pointer of each text into them."""
        words = hash_words(data, offsets, WHITE_SPACE, self.fold, self.cuts)
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            if len(self.known) + new.sum() > MAX_KNOWN_WORDS:
                self._forget()
                new[:] = True
            self._learn(distinct[new], data, words.starts[first[new]], words.ends[first[new]])
            at = np.searchsorted(self.known, distinct)
        begin, counts = self.at[at][which], self.counts[at][which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], counts)]
        return ids, ends[words.ptr]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        text = data.tobytes()
        found = [self.encode_word(text[a:b].decode()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        counts = np.array([len(x) for x in found], np.int64)
        at = len(self.pool) + np.cumsum(counts) - counts
        self.pool = np.concatenate([self.pool, np.array([i for x in found for i in x], np.uint32)])
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.at = np.insert(self.at, place, at)
        self.counts = np.insert(self.counts, place, counts)


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that the tasks of a worker share."""
    return WordEncoder(tokenizer_file)
