"""Align the tokens of two tokenizers over the same text by pointer jumping.

Both token rows tile the bytes of a text. Every token points to the token that
reaches farthest to the right among those it overlaps; taking the successor's
successor again and again brings all tokens of a group to its last one. Groups end
where tokens of both tokenizers end. Merges of both stop at white space, and after letters, so a text is
aligned by its words with the white space before them, each distinct one once.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctscope.llm.batches import in_pieces, texts_of
from acctscope.llm.units import WHITE, FileEncoder, byte_symbols
from acctscope.operators.common import materialize

REMEMBERED = 300_000
SHIFT = 1 << 20
SPACE = "▁"
# a text starts with a space here, so white space is left alone only at its end
WORDS = f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+"
# the same, but a run of Latin letters before a sign is a unit of its own
LATIN = "[A-Za-zÀ-ÖØ-öø-ɏ]"
PARTS = f"[{WHITE}]*{LATIN}+(?![^\\W_])|{WORDS}"


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the number of the B token that ends its group.

    Both rows of ends rise and finish at the same byte.
    """
    # the last token of the other row that starts before this one ends
    farthest_b = np.searchsorted(b_ends, a_ends, "left")
    farthest_a = np.searchsorted(a_ends, b_ends, "left")
    count = len(a_ends)
    onward = np.where(a_ends[farthest_a] > b_ends, farthest_a, count + np.arange(len(b_ends))) if count else np.zeros(0, np.int64)
    pointer = np.concatenate([count + farthest_b, onward])
    while True:
        further = pointer[pointer]
        if np.array_equal(further, pointer):
            return pointer[:count] - count, pointer[count:] - count
        pointer = further


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count, in one row."""
    first = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - first, counts)


class Aligner:
    """Remembers each distinct unit: its tokens, groups, their text and the linked ids."""

    def __init__(self, first: str, second: str):
        import sentencepiece

        self.a = FileEncoder(first, special_as_text=True)
        self.b = sentencepiece.SentencePieceProcessor(model_file=second)
        symbols = byte_symbols()
        vocabulary = self.a.whole.get_vocab(with_added_tokens=True)
        a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            a_sizes[number] = len(token) if all(c in symbols for c in token) else len(token.encode())
        self.a_sizes = a_sizes
        # shorter units recur more often, but no piece may reach from a letter into the sign after it
        crossing = re.compile(f"{LATIN}(?:[^\\w{SPACE}]|_)")
        across = any(crossing.search(self.b.id_to_piece(n)) for n in range(self.b.get_piece_size()) if not (self.b.is_byte(n) or self.b.is_control(n) or self.b.is_unknown(n)))
        self.units_of = re.compile(WORDS if across else PARTS).findall
        self.b_spelled = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(n) else piece.replace(SPACE, " ").encode() for n, piece in ((n, self.b.id_to_piece(n)) for n in range(self.b.get_piece_size()))]
        self.b_sizes = np.array(list(map(len, self.b_spelled)), np.int64)
        self.space, self.line = self.b.piece_to_id(SPACE), self.b.encode("\n")
        # an id with what may follow it: another of its row, or the end of the row in its group
        self.a_text = [f"{n}{after}" for n in range(len(a_sizes)) for after in ",|"]
        self.both_texts = self.a_text + [f"{n}{after}" for n in range(len(self.b_sizes)) for after in ",;"]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.text: list[str] = []
        # per unit: tokens of A and B, groups, links; -1 tokens of A where the tokenizers disagree on the bytes
        self.counts = np.zeros((0, 4), np.int64)
        self.links, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _pieces(self, units: list[str]) -> list[list[int]]:
        """B's ids of each unit; the library itself puts a space before a text."""
        found = self.b.encode([unit[1:] if unit[0] == " " else "\n" + unit for unit in units], num_threads=1)
        for n, unit in enumerate(units):
            if unit == " ":
                found[n] = [self.space]
            elif unit[0] != " ":
                # a line break stands apart from the space put before it and from what follows
                found[n] = found[n][len(self.line) :] if found[n][: len(self.line)] == self.line else []
        return found

    def learn(self, units: list[str]) -> None:
        """Align units that are not known yet."""
        a_rows, b_rows = self.a.ids_of(units), self._pieces(units)
        spelled = list(map(str.encode, units))
        sizes = np.fromiter(map(len, spelled), np.int64, len(units))
        a_counts, b_counts = (np.fromiter(map(len, rows), np.int64, len(units)) for rows in (a_rows, b_rows))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(rows), np.int64, int(counts.sum())) for rows, counts in ((a_rows, a_counts), (b_rows, b_counts)))
        b_unit = np.repeat(np.arange(len(units)), b_counts)
        same = np.bincount(b_unit, self.b_sizes[b_ids], len(units)) == sizes
        if not same.all() or b"".join(map(self.b_spelled.__getitem__, b_ids.tolist())) != b"".join(spelled):
            # some unit is not what B's pieces spell: find out which, and leave its tokens out
            same = np.array([b"".join(map(self.b_spelled.__getitem__, row)) == own for row, own in zip(b_rows, spelled, strict=True)], bool)
            a_ids, b_ids = a_ids[np.repeat(same, a_counts)], b_ids[np.repeat(same, b_counts)]
            a_counts, b_counts = np.where(same, a_counts, 0), np.where(same, b_counts, 0)
            b_unit = np.repeat(np.arange(len(units)), b_counts)
        a_sizes = self.a_sizes[a_ids]
        a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(self.b_sizes[b_ids])
        a_group, b_group = group_ends(a_ends, b_ends)
        # every A token meets the B tokens from the first that ends after its start to the last that starts before its end
        low = np.searchsorted(b_ends, a_ends - a_sizes, "right")
        met = np.searchsorted(b_ends, a_ends, "left") - low + 1
        links = np.repeat(a_ids, met) * SHIFT + b_ids[_ragged(low, met)]
        a_unit = np.repeat(np.arange(len(units)), a_counts)
        tally = lambda owner, weights=None: np.bincount(owner, weights, len(units)).astype(np.int64)
        counts = np.stack([np.where(same, a_counts, -1), b_counts, tally(b_unit[np.unique(b_group)]), tally(a_unit, met)], 1)
        # the ids in writing order: by group, A before B
        a_last, b_last = (np.append(group[1:] != group[:-1], True)[: len(group)] for group in (a_group, b_group))
        codes = np.concatenate([2 * a_ids + a_last, len(self.a_text) + 2 * b_ids + b_last])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        written = list(map(self.both_texts.__getitem__, codes[order].tolist()))
        ends = np.cumsum(a_counts + b_counts).tolist()
        self.text += ["".join(written[start:end]) for start, end in zip([0, *ends], ends, strict=False)]
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units)), strict=True))
        self.counts, self.links = np.concatenate([self.counts, counts]), np.concatenate([self.links, links])
        self.starts = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts in one row, by their number here, and how many each text has."""
        units = [self.units_of(" " + text) if text else [] for text in texts]
        different = set().union(*units)
        new = different.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.forget()
            new = different
        if new:
            self.learn(list(new))
        lengths = np.array(list(map(len, units)), np.int64)
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(units)), np.int64, int(lengths.sum())), lengths


@lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """The process's aligner for two tokenizer files."""
    return Aligner(first, second)


def _aligned(docs: DataFrame, first: str, second: str, key: str, text: str) -> DataFrame:
    """A row for each text, with its units as numbers in its chunk of texts.

    The first row of a chunk also holds the chunk's distinct linked id pairs
    (``pairs``), how many of its texts have each (``holders``), and the links of each
    of its units (``links``, as places in ``pairs``, and ``sizes``).
    """

    def run(batches):
        chunk = TaskContext.get().partitionId() << 32

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal chunk
            chunk += 1
            own, rows = aligner(first, second), batch.num_rows
            units, lengths = own.align(texts_of(batch.column(1)))
            owner = np.repeat(np.arange(rows), lengths)
            # texts on whose bytes the tokenizers disagree have no tokens
            lost = np.bincount(owner, own.counts[units, 0] < 0, rows) > 0
            units, owner = units[~lost[owner]], owner[~lost[owner]]
            ends = np.cumsum(np.where(lost, 0, lengths)).tolist()
            listed = units.tolist()
            groups = ["".join(map(own.text.__getitem__, listed[start:end]))[:-1] for start, end in zip([0, *ends], ends, strict=False)]
            sums = [np.bincount(owner, column, rows).astype(np.int64) for column in own.counts[units].T]

            different, place = np.unique(units, return_inverse=True)
            sizes = own.counts[different, 3]
            pairs, links = np.unique(own.links[_ragged(own.starts[different], sizes)], return_inverse=True)
            met = np.unique(owner * max(1, len(different)) + place)
            at, unit = np.divmod(met, max(1, len(different)))
            linked = links[_ragged((np.cumsum(sizes) - sizes)[unit], sizes[unit])]
            once = np.unique(np.repeat(at, sizes[unit]) * max(1, len(pairs)) + linked)
            holders = np.bincount(once % max(1, len(pairs)), minlength=len(pairs))

            packed = place.astype("<u4").tobytes()
            alone = lambda value, kind: pa.array([value, *[None] * (rows - 1)], kind)
            return pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(rows, chunk)),
                    *map(pa.array, sums),
                    pa.array([hashlib.sha256(own.encode()).hexdigest() if own else "" for own in groups]),
                    pa.array([packed[4 * start : 4 * end] for start, end in zip([0, *ends], ends, strict=False)], pa.binary()),
                    alone(sizes.astype("<u4").tobytes(), pa.binary()),
                    alone(links.astype("<u4").tobytes(), pa.binary()),
                    alone(pairs, pa.list_(pa.int64())),
                    alone(holders, pa.list_(pa.int64())),
                ],
                names=[key, "chunk", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "units", "sizes", "links", "pairs", "holders"],
            )

        return in_pieces(batches, text, work)

    kind = docs.schema[key].dataType.simpleString()
    counts = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, chunk bigint, {counts}, units binary, sizes binary, links binary, pairs array<bigint>, holders array<bigint>")


def align_tokens(docs: DataFrame, first: str, second: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers lie over each text, and how usual their links are.

    ``first`` is a byte-level BPE file (A) and reads a space before the text; ``second``
    is a sentencepiece model (B) that puts one there itself. Special tokens' spellings are
    ordinary text. A token of A and one of B link where they share bytes; an id pair's
    count is the number of rows that hold it linked.

    Returns per row ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    whose count is the highest of their A id), ``count_sum`` (over links) and
    ``groups_sha256`` of the groups, written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts,
    and those whose bytes the tokenizers do not give back, have zeros and an empty
    string. Repeated keys give a row each; further columns are left out.
    """
    written = materialize(_aligned(docs, first, second, key, text))
    held = written.where("pairs IS NOT NULL").select(F.col("chunk").alias("part"), F.explode(F.arrays_zip("pairs", "holders")).alias("own")).select("part", F.col("own.pairs").alias("pair"), F.col("own.holders").alias("holders"))
    # an id of A has as many pairs as B has ids at most
    own_id = Window.partitionBy(F.shiftright("pair", 20))
    counted = held.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn("best", F.col("count") == F.max("count").over(own_id))
    known = held.select("part", "pair").join(counted, "pair")
    sums = ["n_a", "n_b", "n_groups", "n_links"]

    def total(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        head = texts.filter(pc.is_valid(texts["sizes"]))
        sizes, links = (np.frombuffer(head[name][0].as_py(), "<u4") for name in ("sizes", "links"))
        of_unit = np.repeat(np.arange(len(sizes)), sizes)
        units = [np.frombuffer(own, "<u4") for own in texts["units"].to_pylist()]
        owner, units = np.repeat(np.arange(len(units)), list(map(len, units))), np.concatenate(units)
        added = []
        for name in ("best", "count"):
            value = counts[name].to_numpy().astype(np.float64)
            by_unit = np.bincount(of_unit, value[links], len(sizes))
            added.append(pa.array(np.bincount(owner, by_unit[units], texts.num_rows).astype(np.int64)))
        return pa.table([texts[key], *[texts[name] for name in sums], *added, texts["groups_sha256"]], names=[key, *sums, "n_best", "count_sum", "groups_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    rows = written.drop("pairs", "holders").groupBy("chunk").cogroup(known.groupBy("part"))
    return rows.applyInArrow(total, f"`{key}` {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
