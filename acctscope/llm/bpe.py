"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

Each word is a row of symbols. The leaves of its tree hold, for every adjacent
pair, the pair's merge rank with its position in the low bits, so the root is
the leftmost pair of the lowest rank. A merge changes at most three leaves, each
repaired by one walk to the root. All words of a batch take their next merge
together as numpy operations, until no root holds a mergeable pair.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from acctscope.llm.batches import in_pieces, texts_of
from acctscope.llm.units import UnitEncoder, byte_symbols

# how byte-level BPE files of this kind split text into words
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.int64(2**62)


class MergeTable:
    """The vocabulary and ranked merges of a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        symbols = byte_symbols()
        self.first = np.zeros(256, np.int64)
        for character, byte in symbols.items():
            self.first[byte] = vocabulary[character]
        self.size = max([*vocabulary.values(), *self.special.values()]) + 1
        pairs = [merge if isinstance(merge, list) else merge.split(" ") for merge in merges]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.spelled = [b""] * self.size
        for token, number in vocabulary.items():
            self.spelled[number] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        for token, number in self.special.items():
            self.spelled[number] = token.encode()
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; NO_PAIR where none merges or a side is missing (-1)."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word. Words of like length share a batch."""
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        widths: dict[int, list[int]] = {}
        for n, word in enumerate(words):
            if word:
                widths.setdefault(max(1, (len(word) - 1).bit_length()), []).append(n)
        for bits, members in widths.items():
            step = max(1, 2_000_000 >> bits)
            for start in range(0, len(members), step):
                chosen = members[start : start + step]
                for n, ids in zip(chosen, self._merge([words[n] for n in chosen], bits), strict=True):
                    out[n] = ids
        return out

    def _merge(self, words: list[bytes], bits: int) -> list[np.ndarray]:
        width = 1 << bits
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        filled = np.arange(width) < lengths[:, None]
        symbols = np.full((len(words), width), -1, np.int64)
        symbols[filled] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        place = np.arange(width)
        # the neighbours of each living symbol; width stands for none
        after = np.where(place + 1 < lengths[:, None], place + 1, width)
        before = np.broadcast_to(np.where(place > 0, place - 1, width), symbols.shape).copy()
        tree = np.full((len(words), 2 * width), NO_PAIR, np.int64)
        ranks = self.rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(len(words), width - 1)
        tree[:, width:-1] = np.where(ranks < NO_PAIR, ranks * width + place[:-1], NO_PAIR)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        rows = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(rows):
            root = tree[rows, 1]
            left = root & (width - 1)
            right = after[rows, left]
            symbols[rows, left] = self.merged[root >> bits]
            symbols[rows, right] = -1
            beyond = after[rows, right]
            after[rows, left] = beyond
            inner = beyond < width
            before[rows[inner], beyond[inner]] = left[inner]
            previous = before[rows, left]
            self._update(tree, rows, right, np.full(len(rows), NO_PAIR), width)
            self._pair(tree, symbols, rows, left, beyond, bits)
            outer = previous < width
            self._pair(tree, symbols, rows[outer], previous[outer], left[outer], bits)
            rows = rows[tree[rows, 1] < NO_PAIR]
        kept = symbols >= 0
        return np.split(symbols[kept], np.cumsum(kept.sum(1))[:-1])

    def _pair(self, tree, symbols, rows, left, right, bits) -> None:
        width = 1 << bits
        second = np.where(right < width, symbols[rows, np.minimum(right, width - 1)], -1)
        rank = self.rank(symbols[rows, left], second)
        self._update(tree, rows, left, np.where(rank < NO_PAIR, (rank << bits) + left, NO_PAIR), width)

    @staticmethod
    def _update(tree, rows, leaf, value, width) -> None:
        node = leaf + width
        tree[rows, node] = value
        while width > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            width >>= 1

    def encode_units(self, units: list[str]) -> list[np.ndarray]:
        """The ids of short texts; a special token's own text gives its id."""
        words: dict[bytes, int] = {}
        plans: list[list[int]] = []
        for unit in units:
            plan: list[int] = []
            for part in self.splitter.split(unit) if self.splitter else [unit]:
                if part in self.special:
                    plan.append(-1 - self.special[part])
                else:
                    plan.extend(words.setdefault(word.encode(), len(words)) for word in WORDS.findall(part))
            plans.append(plan)
        ids = self.encode_words(list(words))
        parts = lambda plan: [ids[n] if n >= 0 else np.array([-1 - n]) for n in plan]
        return [ids[plan[0]] if len(plan) == 1 and plan[0] >= 0 else np.concatenate([*parts(plan), np.zeros(0, np.int64)]) for plan in plans]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids spell; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


@lru_cache(maxsize=2)
def tree_encoder(path: str) -> UnitEncoder:
    """The process's encoder for a byte-level BPE file."""
    return UnitEncoder(merge_table(path).encode_units)


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's token ids: ``key``, ``ids`` (array of int).

    A null or empty text has no ids. Repeated keys give a row each; further
    columns are left out.
    """

    def run(batches):
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = tree_encoder(tokenizer).encode(texts_of(batch.column(1)))
            offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), "<u4").astype(np.int32))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), values)], names=[key, "ids"])

        return in_pieces(batches, text, work)

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """The text that each row's ``ids`` spell: ``key``, ``text``. Null ids give a null text."""

    def run(batches):
        for batch in batches:
            table = merge_table(tokenizer)
            texts = [None if not ids.is_valid else table.decode(ids.values.to_numpy(zero_copy_only=False)) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[key, "text"])

    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {encoded.schema[key].dataType.simpleString()}, text string")


def round_trip_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode its ids again, keeping digests of both.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8). A null text
    counts as empty. Ids and texts of a batch never leave their task.
    """

    def run(batches):
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            table, rows = merge_table(tokenizer), []
            for found in tree_encoder(tokenizer).encode(texts_of(batch.column(1))):
                ids = np.frombuffer(found, "<u4")
                listed = ",".join(map(table_decimals(tokenizer).__getitem__, ids.tolist()))
                rows.append((len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(table.decode(ids).encode()).hexdigest()))
            counts, first, second = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(first), pa.array(second)], names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

        return in_pieces(batches, text, work)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


@lru_cache(maxsize=2)
def table_decimals(path: str) -> list[str]:
    """Each id in decimal digits."""
    return list(map(str, range(merge_table(path).size)))


def default_tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
