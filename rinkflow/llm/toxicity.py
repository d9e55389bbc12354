"""Toxicity by compression distance: which dictionary makes a text's words shorter.

Two zstandard dictionaries are trained, on words typical of toxic texts and
on words of ordinary ones. A window is one word, written so that it only
matches a dictionary from its start on: each letter becomes a four-byte code of
the word up to there. A window that the toxic dictionary shortens by more is a
hint; how many and how strong hints make a text toxic is calibrated on labelled
texts that the dictionaries were not trained on.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkflow.llm.text import words_of
from rinkflow.session import configure

#: Labelled texts that a model is fitted on at most, of each kind.
MOST_TOXIC, MOST_ORDINARY = 2_500, 10_000
#: One labelled text of so many calibrates; the others train the dictionaries.
CALIBRATES = 4
MARGINS = (0.2, 0.3, 0.4, 0.5)
#: Most words whose margins a task remembers.
MOST_MARGINS = 250_000
LEVEL = 19
MOST_DICTIONARY = 400_000


def window(word: bytes) -> bytes:
    """A word as codes of its beginnings."""
    state, codes = xxhash.xxh32(), []
    for i in range(len(word)):
        state.update(word[i : i + 1])
        codes.append(state.digest())
    return b"".join(codes)


@dataclass
class Toxicity:
    """Two dictionaries, and the calibration of a text's hints."""

    toxic: bytes
    ordinary: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        self.margins: dict[bytes, float] = {}
        self.compressors: list = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"margins": {}, "compressors": []}

    def margin(self, word: bytes) -> float:
        """How much shorter the toxic dictionary makes a word than the ordinary one, as a share of its length."""
        if word not in self.margins:
            if len(self.margins) > MOST_MARGINS:
                self.margins.clear()
            if not self.compressors:
                self.compressors = [_compressor(d) for d in (self.toxic, self.ordinary)]
            text = window(word)
            toxic, ordinary = (len(c.compress(text)) for c in self.compressors)
            self.margins[word] = (ordinary - toxic) / len(text)
        return self.margins[word]

    def hints(self, text: bytes) -> np.ndarray:
        """The strongest margin, then the number and share of words beyond each of MARGINS."""
        found = np.array([self.margin(w) for w in words_of(text)] or [0.0])
        beyond = np.array([(found >= m).sum() for m in MARGINS])
        return np.concatenate([[found.max()], np.log1p(beyond), beyond / len(found)])

    def score(self, text: bytes) -> float:
        """Probability that a text is toxic."""
        z = self.weights[0] + self.weights[1:] @ ((self.hints(text) - self.mean) / self.spread)
        return float(1 / (1 + np.exp(-z)))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def _dictionary(texts: list[bytes], words: set[bytes]) -> bytes:
    """A dictionary trained on the given words of the texts, or those words where they are too few to train on."""
    samples = [b"".join(map(window, own)) for t in texts if (own := [w for w in words_of(t) if w in words])]
    plain = b"".join(map(window, sorted(words)))
    try:
        return zstandard.train_dictionary(min(MOST_DICTIONARY, 2 * len(plain) + 1_000), samples).as_bytes()
    except zstandard.ZstdError:
        return plain[-MOST_DICTIONARY:] or bytes(8)


def fit(toxic: list[bytes], ordinary: list[bytes]) -> Toxicity:
    """A model of toxic and ordinary texts."""
    trains = [[t for i, t in enumerate(texts) if i % CALIBRATES] for texts in (toxic, ordinary)]
    in_toxic, in_ordinary = (Counter(w for t in texts for w in set(words_of(t))) for texts in trains)
    n_toxic, n_ordinary = (max(1, len(t)) for t in trains)
    typical = {
        w for w, n in in_toxic.items()
        if n >= max(2, 0.004 * n_toxic) and (n + 0.5) / n_toxic >= 20 * (in_ordinary[w] + 0.5 * n_ordinary / 10_000) / n_ordinary
    }
    usual = {w for w, n in in_ordinary.items() if n >= max(2, 0.002 * n_ordinary)} - typical
    model = Toxicity(_dictionary(trains[0], typical), _dictionary(trains[1], usual), *np.zeros((3, 1)))
    held = [(t, y) for y, texts in ((1, toxic), (0, ordinary)) for t in texts[::CALIBRATES]]
    hints = np.array([model.hints(t) for t, _ in held] or [model.hints(b"")])
    is_toxic = np.array([y for _, y in held] or [0])
    model.mean, model.spread = hints.mean(0), hints.std(0) + 1e-6
    x = np.column_stack([np.ones(len(hints)), (hints - model.mean) / model.spread])
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method for logistic regression with a weak prior
        p = 1 / (1 + np.exp(-x @ weights))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (is_toxic - p) - 0.3 * weights)
    model.weights = weights
    return model


def fit_labelled(docs: DataFrame, labels: DataFrame, folds: int = 5) -> Toxicity:
    """A model from a bounded sample of the labelled texts outside the held-out fold.

    ``labels`` has doc_id and toxic (0, 1 or NULL). Rows whose crc32(doc_id as
    text) is divisible by ``folds`` are not looked at. At most MOST_TOXIC and
    MOST_ORDINARY texts, drawn by hash, reach the driver.
    """
    configure(docs.sparkSession)
    known = labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != 0).select("doc_id", "toxic").distinct()
    sample = []
    for toxic, most in ((1, MOST_TOXIC), (0, MOST_ORDINARY)):
        drawn = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id")
        rows = docs.where("text is not null").select("doc_id", "text").join(drawn, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(most)
        sample.append([r.text.encode() for r in rows.collect()])
    return fit(*sample)


def toxicity(text: Column, model: Toxicity) -> Column:
    """The model's score of each whole text, 0 to 1; NULL counts as empty."""
    score = F.pandas_udf(lambda texts: texts.map(lambda t: model.score(t or b"")).astype(float), "double")
    return score(F.coalesce(text, F.lit("")).cast("binary"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_labelled(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 5 == 0
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
