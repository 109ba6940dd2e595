"""Byte-pair encoding of whole texts by guessing and checking.

Each distinct word is first cut greedily into the longest known tokens.  The guess is
right exactly when every two neighbours could stand side by side after the ordinary
merging, which is checked for all neighbours of a batch at once.  Only words that fail
are merged pair by pair.  Words recur, so every task remembers what it has seen.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Distinct words after which a Python process drops those that it has not met since the last time.
REMEMBERED_WORDS = 500_000
_END = "</w>"
_NONE = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15
#: Words of more bytes are merged outright, as a batch would wait for their many tokens.
_LONG_WORD = 100
#: Texts of earlier characters are in normal form already and are split here; others by the tokenizer itself.
_LATIN = 0x250
_LEAVING = "".join(chr(c) for c in range(_LATIN) if max(chr(c).lower()) >= chr(_LATIN))  # their lower-case forms are later characters
_UNUSUAL = re.compile(f"[\\x00\\x01\\x1c-\\x1f{_LEAVING}{chr(_LATIN)}-{chr(sys.maxunicode)}]")
#: First characters of pieces that are one word as they stand, or a special token.
_WORD, _SPECIAL = "\x00", "\x01"


def _class_of(prefix: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(_LATIN) if unicodedata.category(chr(c)).startswith(prefix))


def _byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte value."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordTokenizer:
    """Encodes with a word-level BPE file of the ``tokenizers`` library (lower case, ``</w>`` word ends).

    Without ``guess``, all new words are merged pair by pair, which is quicker where most guesses fail.
    """

    def __init__(self, path: str, guess: bool = True) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        if model["end_of_word_suffix"] != _END or described["decoder"] is not None:
            raise ValueError(f"{path} is not a word-level BPE vocabulary without decoder")
        self.library = Tokenizer.from_file(path)
        vocab, merges = model["vocab"], model["merges"]
        added = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self._special = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        size = max([*vocab.values(), *added.values()]) + 1
        self.token = [""] * size
        for token, i in {**vocab, **added}.items():
            self.token[i] = token
        self._letters = _byte_letters()
        self._packed = [i.to_bytes(4, "little") for i in range(size)]
        self._bytes = {letter: b for b, letter in enumerate(self._letters)}
        letters, numbers = _class_of("L"), _class_of("N")
        space = "".join(c for c in map(chr, [*range(9, 14), 32, 0x85, 0xA0]))
        self._words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{re.escape(space)}{letters}{numbers}]+").findall
        self._ids: dict[str, bytes] = {}
        self._forget()
        self._guesses = guess
        if guess:
            self._prepare_guesses(vocab, merges, size)

    def _prepare_guesses(self, vocab: dict[str, int], merges: list[list[str]], size: int) -> None:
        # When each token is born, and of which two.
        self._born, self._parts = np.full(size, -1), np.zeros((2, size), dtype=np.int64)
        self._merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair, made = (vocab[left], vocab[right]), vocab[left + right]
            self._merge.setdefault(pair, (rank, made))
            if self._born[made] < 0:
                self._born[made], self._parts[:, made] = rank, pair
        self._size = size
        pairs = np.array([(a * size + b, rank) for (a, b), (rank, _) in self._merge.items()], dtype=np.int64).reshape(-1, 2)
        self._pairs, self._ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        # A token that merging itself never makes may not be guessed.
        made = np.flatnonzero(self._born >= 0)
        self._reachable = np.ones(size, dtype=bool)
        self._reachable[made] = self._compatible(*self._parts[:, made], self._born[made])
        for i in made[np.argsort(self._born[made])]:
            self._reachable[i] &= self._reachable[self._parts[0, i]] and self._reachable[self._parts[1, i]]
        self._index_beginnings(vocab)

    def _forget(self) -> None:
        """Start anew, but keep what is known at hand until the next time, as common words come again soon."""
        self._older, self._ids = self._ids, {}
        self._of_word: dict[str, bytes] = {}

    def _index_beginnings(self, vocab: dict[str, int]) -> None:
        """Hashes of all beginnings of tokens, with the token each one is: inside a word, and at its end."""
        found: dict[int, list[int]] = {}
        for token, i in vocab.items():
            inner, value = token.removesuffix(_END), 0
            for letter in inner:
                value = (value * _BASE + self._bytes[letter] + 1) & 0xFFFFFFFFFFFFFFFF
                entry = found.setdefault(value, [-1, -1])
            if self._reachable[i]:
                entry[inner != token] = i
        self._hashes = np.array(sorted(found), dtype=np.uint64)
        self._token_at = np.array([found[h] for h in sorted(found)], dtype=np.int64).T.copy()

    def _compatible(self, left: np.ndarray, right: np.ndarray, final: np.ndarray | int = _NONE) -> np.ndarray:
        """Whether merging leaves the border between each two neighbouring tokens alone.

        Looks back from the finished tokens to their parts at the border.  The border
        falls if two parts that touch it could merge before either is merged elsewhere;
        of equal merges the left one comes first.  ``final`` is when the two tokens merge
        themselves, for borders that last until then.
        """
        left, right = left.copy(), right.copy()
        left_dies = np.broadcast_to(final, left.shape).copy()
        right_dies = left_dies - 1
        good, open_ = np.ones(len(left), dtype=bool), np.arange(len(left))
        while len(open_):
            a, b = left[open_], right[open_]
            key = a * self._size + b
            at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
            rank = np.where(self._pairs[at] == key, self._ranks[at], _NONE)
            good[open_] = ~((rank < left_dies[open_]) & (rank <= right_dies[open_]))
            born_a, born_b = self._born[a], self._born[b]
            go_on = good[open_] & ((born_a >= 0) | (born_b >= 0))
            open_, a, b, born_a, born_b = open_[go_on], a[go_on], b[go_on], born_a[go_on], born_b[go_on]
            older = born_a > born_b
            left[open_[older]], left_dies[open_[older]] = self._parts[1, a[older]], born_a[older]
            right[open_[~older]], right_dies[open_[~older]] = self._parts[0, b[~older]], born_b[~older]
        return good

    def _guess(self, data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match from the left in all words at once: tokens, and the word of each."""
        at, alive, tokens, words = at.copy(), np.arange(len(at)), [], []
        while len(alive):
            start, end = at[alive], ends[alive]
            value, best, size = np.zeros(len(alive), dtype=np.uint64), np.zeros(len(alive), dtype=np.int64), np.zeros(len(alive), dtype=np.int64)
            growing, length = np.arange(len(alive)), 0
            while len(growing):
                value[growing] = value[growing] * np.uint64(_BASE) + data[start[growing] + length] + np.uint64(1)
                length += 1
                place = np.minimum(np.searchsorted(self._hashes, value[growing]), len(self._hashes) - 1)
                known = self._hashes[place] == value[growing]
                growing, place = growing[known], place[known]
                closes = start[growing] + length == end[growing]
                token = self._token_at[closes.astype(np.int64), place]
                fits = token >= 0
                best[growing[fits]], size[growing[fits]] = token[fits], length
                growing = growing[~closes]
            tokens.append(best)
            words.append(alive)
            at[alive] += size
            alive = alive[at[alive] < end]
        word = np.concatenate(words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(tokens)[order], word[order]

    def _merged(self, word: str) -> bytes:
        """Ids of a word by ordinary merging."""
        spelt = word if word.isascii() and word.isprintable() else "".join(map(self._letters.__getitem__, word.encode()))
        return b"".join([self._packed[t.id] for t in self.library.model.tokenize(spelt)])

    def _learn_words(self, words: list[str]) -> None:
        if not self._guesses:
            self._of_word.update((w, self._merged(w)) for w in words)
            return
        spelt = [w.encode() for w in words]
        for word, s in zip(words, spelt, strict=True):
            if len(s) > _LONG_WORD:
                self._of_word[word] = self._merged(word)
        words, spelt = [w for w in words if w not in self._of_word], [s for s in spelt if len(s) <= _LONG_WORD]
        if not words:
            return
        ends = np.cumsum([len(s) for s in spelt])
        tokens, word_of = self._guess(np.frombuffer(b"".join(spelt), dtype=np.uint8), np.concatenate(([0], ends[:-1])), ends)
        inside = np.flatnonzero(word_of[1:] == word_of[:-1])
        failed = np.zeros(len(words), dtype=bool)
        failed[word_of[inside[~self._compatible(tokens[inside], tokens[inside + 1])]]] = True
        ids, edges = tokens.astype("<u4").tobytes(), np.searchsorted(word_of, np.arange(len(words) + 1)) * 4
        for word, start, end, bad in zip(words, edges[:-1].tolist(), edges[1:].tolist(), failed.tolist(), strict=True):
            self._of_word[word] = self._merged(word) if bad else ids[start:end]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces, which may hold several words each."""
        plain = {p for p in pieces if p.isascii() and p.isalpha()}  # one word each
        words = {p: [p[1:]] if p[0] == _WORD else self._words(p) for p in pieces - plain if p[0] != _SPECIAL}
        self._learn_words(list(plain.union(*words.values()).difference(self._of_word)))
        self._ids.update((p, self._of_word[p]) for p in plain)
        for piece, found in words.items():
            self._ids[piece] = b"".join([self._of_word[w] for w in found])
        for piece in pieces - plain - words.keys():
            self._ids[piece] = self.special[piece[1:]]

    def _split(self, text: str) -> list[str]:
        """A text's pieces between white space; special tokens are pieces of their own."""
        if self._special and "<" in text and self._special.search(text):
            parts = self._special.split(text)
            return [p for k, part in enumerate(parts) for p in ([_SPECIAL + part] if k % 2 else self._split(part))]
        if not _UNUSUAL.search(text):
            return text.lower().split()
        normal = self.library.normalizer.normalize_str(text)
        words = self.library.pre_tokenizer.pre_tokenize_str(normal)
        return [_WORD + bytes(map(self._bytes.__getitem__, w)).decode() for w, _ in words]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        split = [self._split(text) for text in texts]
        if len(self._ids) > REMEMBERED_WORDS:
            self._forget()
        new = set().union(*split).difference(self._ids)
        again = new & self._older.keys()
        self._ids.update((p, self._older[p]) for p in again)
        new -= again
        if new:
            self._learn(new)
        for pieces in split:
            yield b"".join(map(self._ids.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for: their tokens, joined by blanks, as this vocabulary names no decoder."""
        return " ".join(map(self.token.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@cache
def word_tokenizer(path: str, guess: bool = True) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    return WordTokenizer(path, guess)


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text with the vocabulary at ``path`` and decode the ids again.

    Returns doc_id, ids (little-endian unsigned 32-bit integers) and decoded (the text
    that the ids stand for).  A NULL text is encoded as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = list(tokenizer.encode([t or "" for t in part.column("text").to_pylist()]))
                shown = map(tokenizer.decode, ids)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(shown, pa.string())],
                                                 ["doc_id", "ids", "decoded"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, ids binary, decoded string")


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """Token counts and SHA-256 digests of ids and decoded text, to compare encoders by."""
    coded = encode_and_decode(docs, path)
    return coded.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
