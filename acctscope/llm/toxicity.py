"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: look-alike letters, accents, digits and symbols that
stand for letters become one plain form. Lexicon entries are words and word
beginnings whose weight is learned from labelled texts; exception phrases, in
which an entry is harmless, cancel the matches that they cover. The heaviest match
and the total weight by the text's length give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.llm.batches import in_pieces, texts_of

# letters of other scripts that look like Latin ones
LOOK_ALIKES = dict(
    zip("аеорсухівкмнтԁѕјһԛԝɡαβεηικνορτυχγω", "aeopcyxibkmhtdsjhqwgabenikvoptuxyw", strict=True)
)
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# digits and symbols that stand for letters; l and i count as one letter, as 1 stands for both
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "l": "i"}
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i"}
# an entry shows in so many toxic texts at least, and chance gives its counts less than once in a thousand times
LEAST_TEXTS = 3
LEAST_EVIDENCE = 10.83
SIGN = re.compile(rb"(?<=[a-z0-9\x80-\xff])[@$!|](?=[a-z0-9\x80-\xff])|(?<![^ \n])[@$](?=[a-z])")


def _plain_letters() -> dict[int, str | None]:
    """Accented, full-width and look-alike letters to plain lower-case ones."""
    table: dict[int, str | None] = {ord(c): None for c in INVISIBLE}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F), *range(0x300, 0x370)]:
        plain = "".join(c for c in unicodedata.normalize("NFKD", chr(code)) if not unicodedata.combining(c))
        if plain != chr(code):
            table[code] = plain.lower()
    return table | {ord(c): plain for c, plain in LOOK_ALIKES.items()}


PLAIN = _plain_letters()
LETTERS = bytes(
    ord(DIGITS[chr(c)]) if chr(c) in DIGITS else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def fold(text: str) -> str:
    """The text's words in plain form, with one space before and after each."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(PLAIN)
    data = text.encode()
    if any(sign in data for sign in (b"@", b"$", b"!", b"|")):
        data = SIGN.sub(lambda found: SIGNS[found[0].decode()].encode(), data)
    return " " + b" ".join(data.translate(LETTERS).split()).decode() + " "


@dataclass
class ToxicityModel:
    """Weights of lexicon entries, exception phrases, and the score's curve."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: set[str] = field(default_factory=set)
    curve: tuple[float, ...] = (-6.0, 0.0, 0.0, 0.0)

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "automaton"}

    def matcher(self):
        """The automaton over entries and exceptions, built once per process."""
        if "automaton" not in self.__dict__:
            import ahocorasick

            self.automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self.automaton.add_word(entry, (len(entry), weight))
            for phrase in self.exceptions:
                self.automaton.add_word(phrase, (len(phrase), 0.0))
            if len(self.automaton):
                self.automaton.make_automaton()
        return self.automaton

    def hits(self, folded: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of the matches that no exception covers; the heaviest of each word."""
        if not len(self.matcher()):
            return []
        found = [(end - size + 1, end + 1, weight) for end, (size, weight) in self.matcher().iter(folded)]
        safe = [(start, end) for start, end, weight in found if weight == 0.0]
        best: dict[int, tuple[int, int, float]] = {}
        for hit in found:
            if hit[2] and not any(start <= hit[0] and hit[1] <= end for start, end in safe):
                best[hit[0]] = max(best.get(hit[0], hit), hit, key=lambda own: own[2])
        return list(best.values())

    def measures(self, folded: str) -> tuple[float, float, float]:
        """The heaviest match, the weight of all different ones, and that per hundred words, both on a log scale."""
        different = {folded[start:end]: weight for start, end, weight in self.hits(folded)}
        total = sum(different.values())
        density = 100 * total / max(1, folded.count(" ") - 1)
        return max(different.values(), default=0.0), float(np.log1p(total)), float(np.log1p(density))

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-np.dot(self.curve, (1.0, *self.measures(fold(text)))))))


def entries_of(folded: str) -> set[str]:
    """What a text can add to the lexicon: its words, and beginnings of four to eight letters."""
    found = set()
    for word in set(folded.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in range(4, min(8, len(word)) + 1))
    return found


def _count(texts: DataFrame, parts_of) -> DataFrame:
    """In how many toxic and clean texts of (text, toxic) each part occurs."""

    def run(batches):
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(texts_of(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                counts[toxic].update(parts_of(fold(text)))
        parts = list(counts[0] | counts[1])
        columns = [pa.array(parts, pa.string()), *[pa.array([own[part] for part in parts], pa.int64()) for own in (counts[1], counts[0])]]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "toxic", "clean"])

    counted = texts.select("text", "toxic").mapInArrow(run, "part string, toxic bigint, clean bigint")
    return counted.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _evidence(toxic: int, clean: int) -> Column:
    """The G-test of a part's counts: how far its toxic and clean texts are from the shares of all ``toxic`` and ``clean`` ones."""
    inside, total = F.col("toxic") + F.col("clean"), toxic + clean
    cells = [(F.col("toxic"), inside, toxic), (F.col("clean"), inside, clean), (toxic - F.col("toxic"), total - inside, toxic), (clean - F.col("clean"), total - inside, clean)]
    # the logarithm of 0 is null: an empty cell adds nothing
    return 2 * sum(F.coalesce(count * (F.ln(count) - F.ln(row * F.lit(size / total))), F.lit(0.0)) for count, row, size in cells)


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", texts: int = 4000) -> ToxicityModel:
    """Learn the lexicon, exceptions and curve from texts that ``labels`` marks 0 or 1.

    Uses at most ``texts`` texts of each label, drawn by a hash of the key before
    any text is read, equal ones once, and keeps every entry that they prove. An entry
    needs a few toxic texts and a significant excess of them over clean ones, not
    a share of all, so insults of a rare language are learned too. Null texts and
    labels take no part. Without toxic texts every score is near 0.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("toxic"))
    # a sorted limit keeps only that many rows of each partition, where a window would sort all labels in two tasks
    first = [marked.where(F.col("toxic") == mark).orderBy(F.xxhash64("id"), "id").limit(texts) for mark in (0, 1)]
    drawn = first[0].unionByName(first[1])
    read = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    sample = read.join(F.broadcast(drawn), "id").dropDuplicates(["text", "toxic"]).persist()
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    model = ToxicityModel()
    if sizes.get(1):
        toxic, clean = sizes[1], sizes.get(0, 0)
        odds = F.ln((F.col("toxic") + 0.5) / (toxic + 1)) - F.ln((F.col("clean") + 0.5) / (clean + 1))
        # an entry must show in several texts: a word of one text and its near copies proves nothing
        known = _count(sample, entries_of).where((F.col("toxic") >= LEAST_TEXTS) & (_evidence(toxic, clean) >= LEAST_EVIDENCE)).withColumn("odds", odds)
        covered = set()
        for row in known.where("odds > 1.5").orderBy(F.desc("toxic"), F.desc(F.length("part")), "part").collect():
            part = row["part"]
            starts = [part[:n] for n in range(5, len(part))]
            # of forms that occur in as many toxic texts the longest stays; a known
            # beginning covers its longer forms, unless they say more
            if (part, row["toxic"]) not in covered and row["odds"] > max([model.weights.get(own, -1.0) for own in starts], default=-1.0) + 0.5:
                model.weights[part] = row["odds"]
                covered.update((own, row["toxic"]) for own in starts)
        entries = ToxicityModel(dict(model.weights))
        phrases = _count(sample, lambda folded: phrases_at(folded, entries))
        harmless = phrases.where((F.col("clean") >= 3) & (F.col("toxic") == 0))
        model.exceptions = {row["part"] for row in harmless.collect()}
        model.curve = _fit(sample, model)
    sample.unpersist()
    return model


def phrases_at(folded: str, model: ToxicityModel) -> set[str]:
    """The words that hold a match, alone and with the word before or after."""
    found = set()
    for start, end, _ in model.hits(folded):
        stop = folded.index(" ", end - 1) + 1
        found.add(folded[start:stop])
        if start:
            found.add(folded[folded.rindex(" ", 0, start) : stop])
        if stop < len(folded):
            found.add(folded[start : folded.index(" ", stop) + 1])
    return found


def _fit(sample: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """A logistic curve over the three measures, by Newton's method with a small penalty."""

    def run(batches):
        for batch in batches:
            rows = [model.measures(fold(text)) for text in texts_of(batch.column(0))]
            columns = [pa.array([row[n] for row in rows], pa.float64()) for n in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1)], names=["heaviest", "total", "density", "toxic"])

    rows = np.array(sample.select("text", "toxic").mapInArrow(run, "heaviest double, total double, density double, toxic int").collect(), float)
    # in a fixed order, so that every run sums to the same curve; the sample's size is bounded
    rows = rows[np.lexsort(rows.T)]
    inputs, labels = np.column_stack([np.ones(len(rows)), rows[:, :3]]), rows[:, 3]
    curve = np.zeros(4)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ curve))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(4)
        curve -= np.linalg.solve(bend, inputs.T @ (chance - labels) + 0.1 * curve)
    return tuple(curve.tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1: ``key``, ``score``, ``predicted`` (1 from 0.5 up).

    A null text scores as an empty one. Repeated keys give a row each.
    """

    def run(batches):
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = [model.score(text) for text in texts_of(batch.column(1))]
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(own >= 0.5) for own in scores], pa.int32())], names=[key, "score", "predicted"]
            )

        return in_pieces(batches, text, work)

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double, predicted int")
