"""Language identification with a byte convolutional network.

Filters of several widths slide over byte embeddings; the strongest answer of
each filter in a window feeds a softmax over languages. The network is trained
in numpy on labelled texts. A text is read whole, as windows of fixed length,
and its languages' scores are the mean over its windows by their length.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from acctscope.llm.batches import in_pieces, texts_of
from acctscope.operators.common import top_per_key

UNKNOWN = "und"
PARTITION_GROUPS = 64
LETTER = regex.compile(r"\p{L}")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@dataclass
class ByteNetwork:
    """Weights and the passes over them."""

    languages: list[str]
    length: int = 256
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 20
    depth: int = 8
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, draw: np.random.Generator) -> None:
        """Random weights."""
        new = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"bytes": draw.normal(0, 1, (256, self.depth)).astype(np.float32)}
        for width in self.widths:
            self.weights[f"filter{width}"] = new(width * self.depth, self.filters)
            self.weights[f"floor{width}"] = np.zeros(self.filters, np.float32)
        self.weights["out"] = new(self.filters * len(self.widths), len(self.languages))
        self.weights["bias"] = np.zeros(len(self.languages), np.float32)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The strongest answer of each filter per window, where it was, and the embedded bytes."""
        embedded = self.weights["bytes"][windows].reshape(len(windows), -1)
        strongest, places = [], []
        for width in self.widths:
            steps = windows.shape[1] - width + 1
            row, item = embedded.strides
            view = np.lib.stride_tricks.as_strided(
                embedded, (len(windows), steps, width * self.depth), (row, item * self.depth, item), writeable=False
            )
            answers = view @ self.weights[f"filter{width}"]
            place = answers.argmax(1) if self.training else None
            strongest.append(np.maximum(answers.max(1) + self.weights[f"floor{width}"], 0))
            places.append(place)
        return np.concatenate(strongest, 1), places, embedded

    training = False

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language per window."""
        return softmax(self.pooled(windows)[0] @ self.weights["out"] + self.weights["bias"])

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 4, batch: int = 64, rate: float = 0.004, seed: int = 1) -> None:
        """Fit by Adam on mixed batches."""
        draw = np.random.default_rng(seed)
        self.start(draw)
        self.training = True
        first = {name: np.zeros_like(w) for name, w in self.weights.items()}
        second = {name: np.zeros_like(w) for name, w in self.weights.items()}
        step = 0
        for _ in range(rounds):
            mixed = draw.permutation(len(windows))
            for at in range(0, len(mixed), batch):
                chosen = mixed[at : at + batch]
                step += 1
                for name, slope in self._slopes(windows[chosen], labels[chosen]).items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.999 * second[name] + 0.001 * slope**2
                    size = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
                    self.weights[name] = (self.weights[name] - rate * first[name] / (1 - 0.9**step) / size).astype(np.float32)
        self.training = False

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        hidden, places, embedded = self.pooled(windows)
        error = softmax(hidden @ self.weights["out"] + self.weights["bias"])
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        slopes = {"out": hidden.T @ error, "bias": error.sum(0)}
        back = (error @ self.weights["out"].T) * (hidden > 0)
        spread = np.zeros((len(windows), windows.shape[1], self.depth), np.float32)
        rows = np.arange(len(windows))[:, None, None]
        for n, (width, place) in enumerate(zip(self.widths, places, strict=True)):
            own = back[:, n * self.filters : (n + 1) * self.filters]
            at = place[:, :, None] + np.arange(width)
            seen = embedded.reshape(spread.shape)[rows, at].reshape(len(windows), self.filters, -1)
            slopes[f"filter{width}"] = np.einsum("nf,nfd->df", own, seen)
            slopes[f"floor{width}"] = own.sum(0)
            share = own[:, :, None] * self.weights[f"filter{width}"].T
            np.add.at(spread, (rows, at), share.reshape(*at.shape, self.depth))
        slopes["bytes"] = np.zeros_like(self.weights["bytes"])
        np.add.at(slopes["bytes"], windows, spread)
        return slopes

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each whole text, and its score."""
        lettered = [n for n, text in enumerate(texts) if LETTER.search(text)]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if lettered:
            windows, owner, sizes = windows_of([texts[n] for n in lettered], self.length)
            found = np.concatenate([self.scores(windows[at : at + 64]) for at in range(0, len(windows), 64)])
            total = np.stack([np.bincount(owner, sizes * column, len(lettered)) for column in found.T], 1)
            mean = total / np.bincount(owner, sizes, len(lettered))[:, None]
            for n, best, score in zip(lettered, mean.argmax(1), mean.max(1), strict=True):
                out[n] = (self.languages[best], min(1.0, float(score)))
        return out


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def windows_of(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole texts cut into rows of ``length`` bytes, each row's text, and its bytes in use.

    A-Z count as lower case; the last row of a text is filled up with spaces.
    """
    pieces = [text.encode().translate(LOWER) for text in texts]
    rows = [max(1, -(-len(piece) // length)) for piece in pieces]
    data = b"".join(piece.ljust(count * length) for piece, count in zip(pieces, rows, strict=True))
    owner = np.repeat(np.arange(len(texts)), rows)
    last = np.cumsum(rows) - 1
    sizes = np.full(len(owner), length, np.float64)
    sizes[last] = [max(1, len(piece) - (count - 1) * length) for piece, count in zip(pieces, rows, strict=True)]
    return np.frombuffer(data, np.uint8).reshape(-1, length), owner, sizes


def train_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", texts: int = 400, windows: int = 4
) -> ByteNetwork:
    """Fit the network on labelled texts: ``texts`` of each language, ``windows`` windows of each.

    That sample is drawn by a hash of the key, also among rows that share one. Rows
    with a null text or label take no part. The driver receives about 1 KB a text,
    whatever the table's size.
    """
    length = ByteNetwork.length
    usable = labelled.select(key, text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    # every partition offers its first keys; groups of partitions are trimmed before each language meets in one task
    part = (F.spark_partition_id() % PARTITION_GROUPS).alias("_part")
    keys = usable.select(F.col(lang).alias("_lang"), F.xxhash64(key).alias("_draw"), F.col(key).alias("_key"), part)
    order = [F.col("_draw"), F.col("_key")]
    chosen = top_per_key(top_per_key(keys, ["_lang", "_part"], order, texts), ["_lang"], order, texts).select("_key").distinct()
    span = length * windows
    # an excerpt from anywhere in the text: nothing but its place is drawn here
    place = F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.greatest(F.length(text) - span, F.lit(0)).cast("bigint") + 1).cast("int")
    excerpt = F.substring(F.col(text), place + 1, F.lit(span))
    read = usable.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(
        F.col(lang).alias("_lang"), F.xxhash64(key).alias("_draw"), "_key", excerpt.alias("_text")
    )
    sample = top_per_key(read, ["_lang"], [*order, F.col("_text")], texts).collect()
    sample.sort(key=lambda row: (str(row["_key"]), row["_lang"], row["_text"]))
    languages = sorted({row["_lang"] for row in sample}) or [UNKNOWN]
    network = ByteNetwork(languages)
    if not sample:
        network.start(np.random.default_rng(1))
        return network
    rows, owner, sizes = windows_of([row["_text"] for row in sample], length)
    labels = np.array([languages.index(row["_lang"]) for row in sample])[owner]
    full = sizes >= min(length // 8, sizes.max())
    network.train(rows[full], labels[full])
    return network


def predict_languages(docs: DataFrame, network: ByteNetwork, text: str = "text", pred: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the language of each whole text and its score from 0 to 1.

    A text that is null or has no letter gets ``und`` and the score 0. All columns
    of ``docs`` stay; ``pred`` and ``score`` must be new names.
    """

    def run(batches):
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = network.predict(texts_of(batch.column(batch.schema.get_field_index(text))))
            columns = [*batch.columns, pa.array([name for name, _ in found], pa.string()), pa.array([value for _, value in found], pa.float64())]
            return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, pred, score])

        return in_pieces(batches, text, work)

    schema = StructType([*docs.schema.fields, StructField(pred, StringType()), StructField(score, DoubleType())])
    return docs.mapInArrow(run, schema)


def held_out_share(key: str, parts: int) -> Column:
    """The key's share from 0 to ``parts`` - 1, by the CRC-32 of its decimal text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts
