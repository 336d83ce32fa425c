"""Text quality from compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text resembles the side whose dictionary shrinks it more, so the
difference of its two compressed sizes, divided by its length, tells the sides
apart.  It is taken for the text itself and for its outline (every letter
written as ``a`` or ``A``, every digit as ``0``), which shows shouting, tables and symbol noise in
any language.  Texts are compressed in pieces, each afresh: within one long
stream a text's own history would soon serve better than either dictionary, and
only its start would count.  A logistic curve fitted on labelled texts that no dictionary
has seen turns the differences, with the compression ratio, into a score from
0 to 1.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regflow.llm.staging import bounded_sample

LEVEL = 3
PIECE_BYTES = 4096
# Added to a text's length: one sentence that a dictionary happens to hold must not decide over a short text.
SMOOTHING_BYTES = 200
_OUTLINE = bytes.maketrans(
    string.ascii_lowercase.encode() + bytes(range(128, 256)) + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * (26 + 128) + b"A" * 26 + b"0" * 10)


def views(text: str | None) -> tuple[bytes, bytes]:
    """The two forms of a text that are compressed: its bytes and its outline."""
    raw = (text or "").encode("utf-8", "replace")
    return raw, raw.translate(_OUTLINE)


@dataclass
class QualityModel:
    """Dictionaries per view as (bad, good) bytes, and the logistic curve's coefficients."""

    dictionaries: list[tuple[bytes, bytes]]
    coefficients: np.ndarray
    _compressors: list = field(default_factory=list, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "coefficients": self.coefficients, "_compressors": []}

    def features(self, text: str | None) -> np.ndarray:
        """Bias, one normalised size difference per view, and the text's compression ratio."""
        if not self._compressors:
            for pair in self.dictionaries:
                self._compressors.append([_compressor(d) for d in pair])
        out, ratio = [1.0], 1.0
        for view, (bad, good) in zip(views(text), self._compressors, strict=True):
            size = max(len(view), 1)
            pieces = [view[at:at + PIECE_BYTES] for at in range(0, size, PIECE_BYTES)]
            by_bad, by_good = (sum(len(side.compress(piece)) for piece in pieces) for side in (bad, good))
            out.append(10 * (by_bad - by_good) / (size + SMOOTHING_BYTES))
            if len(out) == 2:
                ratio = min(by_bad, by_good) / size
        # Tiny texts cost more than their own length; the ratio says nothing there.
        return np.array([*out, min(ratio, 0.5)])

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.coefficients, -30, 30))))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


def excerpt(text: Column, characters: int) -> Column:
    """A whole text, or that many characters in a row from a place that the text's hash decides."""
    surplus = F.greatest(F.length(text) - characters, F.lit(0))
    return F.substring(text, F.pmod(F.xxhash64(text), surplus + 1).cast("int") + 1, F.lit(characters))


def fit(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
        max_rows_per_label: int = 2500, max_characters: int = 8192, dictionary_bytes: int = 32768) -> QualityModel:
    """Learn from texts labelled 1 (good) or 0 (bad).

    ``labels`` holds ``id_col`` and ``label_col``.  At most
    ``max_rows_per_label`` labelled ids of either side teach the model, chosen by a
    hash of the id, and each with an excerpt of at most ``max_characters``: that
    bounds what reaches the machine that fits it.  Of an id with several texts
    one is used.  Three quarters of them build the dictionaries, the rest
    fits the curve, which is then set to the share of good labels among all of them.
    Null labels and null texts teach nothing.  Without texts
    of both sides every score is the share of good labels (0.5 without any).
    """
    narrow = labels.select(F.col(id_col).alias("labelled_id"), F.col(label_col).alias("label")) \
        .where(F.col("labelled_id").isNotNull()).distinct()
    sample = bounded_sample(narrow.where("label = 1"), "labelled_id", max_rows_per_label).unionByName(
        bounded_sample(narrow.where("label = 0"), "labelled_id", max_rows_per_label))
    counts = {row.label: row["count"] for row in narrow.where("label in (0, 1)").groupBy("label").count().collect()}
    rows = (documents.select(F.col(id_col).alias("labelled_id"), excerpt(F.col(text_col), max_characters).alias("text"))
            .where(F.col("text").isNotNull())
            .join(F.broadcast(sample), "labelled_id")
            .groupBy("labelled_id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text")).toPandas()
            .sort_values(["labelled_id", "label", "text"], ignore_index=True))
    sides = {label: rows["text"][rows["label"] == label].tolist() for label in (0, 1)}
    return train(sides[0], sides[1], dictionary_bytes, counts.get(1, 0) / max(sum(counts.values()), 1))


def train(bad: list[str], good: list[str], dictionary_bytes: int, good_share: float | None = None) -> QualityModel:
    """Build the dictionaries and fit the logistic curve.

    ``good_share`` is the share of good texts where the model will be used, by default that of the given texts.
    """
    if min(len(bad), len(good)) < 2:
        share = (len(good) + 0.5) / (len(good) + len(bad) + 1)
        return QualityModel([(b"", b"")] * 2, np.array([np.log(share / (1 - share)), 0, 0, 0]))
    split = [([views(t) for i, t in enumerate(side) if i % 4], [t for i, t in enumerate(side) if i % 4 == 0])
             for side in (bad, good)]
    model = QualityModel(
        [tuple(_dictionary([v[k] for v in seen], dictionary_bytes) for seen, _ in split) for k in range(2)],
        np.zeros(4))
    x = np.array([model.features(t) for _, held in split for t in held])
    y = np.repeat([0.0, 1.0], [len(held) for _, held in split])
    model.coefficients = _logistic(x, y)
    if good_share:
        # The sample may hold the sides in other shares than the labels; only the curve's constant depends on them.
        model.coefficients[0] += np.log(good_share / (1 - good_share)) - np.log(y.mean() / (1 - y.mean()))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients of a lightly penalised logistic regression, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curvature, x.T @ (p - y) + ridge * w)
    return w


def score_quality(model: QualityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; a null text is scored as an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(text)
