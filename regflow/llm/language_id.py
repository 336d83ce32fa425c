"""Language identification from character n-grams.

A multinomial logistic regression over TF-IDF weights of hashed character
1-, 2- and 3-grams, trained with the follow-the-regularised-leader (proximal)
rule under an elastic-net penalty, so that most weights stay exactly zero, and
then calibrated with one temperature.

Document frequencies cover every learnable row; only the regression itself is
fitted on a sample, with a bounded number of labelled rows of every language.  A model is a small value (a
table of ``2**HASH_BITS`` rows by languages) that is shipped to the tasks,
where whole texts are scored batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 16
BUCKETS = 1 << HASH_BITS
UNDETERMINED = "und"

# Hash multipliers of the three positions of an n-gram, and one offset per length.
_MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
_OFFSETS = np.array([374761393, 668265263, 1274126177], dtype=np.uint32)
# Characters handled at once, so that a text of any length needs bounded memory.
_CHUNK = 1 << 20


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of every 1-, 2- and 3-gram of the lower-cased text, in chunks."""
    text = text.lower()
    for start in range(0, len(text), _CHUNK):
        chars = np.frombuffer(text[start:start + _CHUNK + 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        own = min(_CHUNK, len(text) - start)
        for n in range(1, 4):
            count = min(own, len(chars) - n + 1)
            if count <= 0:
                continue
            mixed = np.full(count, _OFFSETS[n - 1], dtype=np.uint32)
            for i in range(n):
                mixed = (mixed ^ (chars[i:i + count] * _MULTIPLIERS[i])) * _MULTIPLIERS[0]
            yield mixed >> np.uint32(32 - HASH_BITS)


def has_letter(text: str | None) -> bool:
    """Whether the text holds at least one letter of any script."""
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Weights per bucket and language (IDF included), a bias per language, and a temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """One uncalibrated value per language: the mean weight of the text's n-grams, plus the bias."""
        total, count = np.zeros(len(self.languages)), 0
        for buckets in ngram_buckets(text):
            total += self.weights.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            count += len(buckets)
        return total / max(count, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und`` and 0 without letters."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts, over all rows.

    Each task counts its rows in one array and returns only the buckets it
    met; the result has at most ``BUCKETS`` rows.  Row -1 carries the number
    of texts.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequency, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                if text:
                    present = np.zeros(BUCKETS, dtype=bool)
                    for buckets in ngram_buckets(text):
                        present[buckets] = True
                    frequency += present
                    rows += 1
        met = np.flatnonzero(frequency)
        yield pd.DataFrame({"bucket": np.append(met, -1), "n": np.append(frequency[met], rows)})

    counted = (texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out, rows = np.zeros(BUCKETS, dtype=np.int64), 0
    for bucket, n in zip(counted["bucket"], counted["n"], strict=True):
        if bucket < 0:
            rows = int(n)
        else:
            out[bucket] = n
    return out, rows


def language_sample(rows: DataFrame, max_rows: int, min_per_language: int) -> DataFrame:
    """Rows that stand for every language, however rare.

    ``rows`` has ``id``, ``text`` and ``language``.  Each language gives its
    share of ``max_rows``, but no fewer than ``min_per_language`` or all it
    has: those with the smallest hash of id and text.  Equal rows count once.
    """
    hashed = rows.where(F.col("text").rlike(r"\p{L}"))\
        .withColumn("_hash", F.xxhash64("id", "text").bitwiseAND(F.lit(2 ** 63 - 1)))
    sizes = hashed.groupBy("language").agg(F.approx_count_distinct("_hash").alias("n")).collect()
    total = max(sum(r.n for r in sizes), 1)
    quotas = [(r.language, r.n, max(min_per_language, round(max_rows * r.n / total))) for r in sizes]
    # About twice the quota passes the hash limit, so that what is ranked stays small for a language of any size.
    limits = rows.sparkSession.createDataFrame(
        [(language, quota, 2 ** 63 - 1 if n <= 2 * quota + 100 else (2 ** 63 - 1) * (2 * quota + 100) // n)
         for language, n, quota in quotas], "language string, _quota long, _limit long")
    near = hashed.join(F.broadcast(limits), "language").where(F.col("_hash") <= F.col("_limit")) \
        .groupBy("language", "_quota", "_hash").agg(F.first("id").alias("id"), F.first("text").alias("text"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy("_hash"))
    return near.withColumn("_rank", rank).where("_rank <= _quota").select("id", "text", "language")


def fit(labelled: DataFrame, id_col: str, text_col: str, language_col: str, max_train_rows: int = 3000,
        epochs: int = 3, min_rows_per_language: int = 50) -> LanguageModel:
    """Learn a model from labelled rows.

    Document frequencies are counted over all of them.  The regression sees
    about ``max_train_rows`` rows, dealt over the languages by their size, but
    ``min_rows_per_language`` of each if it has them; every fifth row of a
    language only sets the temperature.  Rows without a language, and texts
    without letters, teach nothing.  Without any usable row the model knows no
    language and answers ``und``.
    """
    rows = labelled.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull())
    frequency, total = document_frequencies(rows, text_col)
    idf = np.log((1 + total) / (1 + frequency)) + 1
    chosen = language_sample(rows.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"),
                                         F.col(language_col).alias("language")), max_train_rows, min_rows_per_language)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, text, language in zip(batch["id"], batch["text"], batch["language"], strict=True):
                if has_letter(text):
                    counts = sum(np.bincount(b, minlength=BUCKETS) for b in ngram_buckets(text))
                    met = np.flatnonzero(counts)
                    out.append((key, language, met.astype("<u4").tobytes(),
                                (counts[met] / counts.sum()).astype("<f4").tobytes()))
            yield pd.DataFrame(out, columns=["id", "language", "buckets", "shares"])

    sample = chosen.mapInPandas(features, "id string, language string, buckets binary, shares binary") \
        .toPandas().sort_values(["id", "language", "buckets"], na_position="first", ignore_index=True)
    languages = sorted(set(sample["language"]))
    examples = [(np.frombuffer(b, "<u4"), np.frombuffer(s, "<f4") * idf[np.frombuffer(b, "<u4")],
                 languages.index(lang))
                for b, s, lang in zip(sample["buckets"], sample["shares"], sample["language"], strict=True)]
    return train(examples, languages, idf, epochs)


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray,
          epochs: int, rate: float = 100.0, smoothing: float = 0.1, l1: float = 1e-3, l2: float = 1e-4,
          ) -> LanguageModel:
    """Follow-the-regularised-leader over ``(buckets, TF-IDF values, language number)``, then calibration."""
    size = len(languages)
    fitted, held, seen = [], [], [0] * size
    for example in examples:
        seen[example[2]] += 1
        # A language with few rows teaches with all of them.
        (fitted if seen[example[2]] % 5 or len(examples) < 10 else held).append(example)
    order = np.random.default_rng(7)
    # The last row stands for the bias: a feature that every text has.
    z, squares = np.zeros((BUCKETS + 1, size)), np.zeros((BUCKETS + 1, size))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((smoothing + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for i in order.permutation(len(fitted)):
            buckets, values, truth = fitted[i]
            at, x = np.append(buckets, BUCKETS), np.append(values, 0.1)[:, None]
            w = weights(at)
            error = _softmax((x * w).sum(axis=0))
            error[truth] -= 1
            gradient = x * error
            grown = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * w
            squares[at] = grown
    w = weights(slice(None))
    model = LanguageModel(languages, (w[:-1] * idf[:, None]).astype(np.float32), w[-1] * 0.1)
    if held and size > 1:
        logits = np.array([(v[:, None] * w[b]).sum(axis=0) + model.bias for b, v, _ in held])
        truths = np.array([t for _, _, t in held])
        grid = np.geomspace(0.001, 20, 160)
        model.temperature = float(min(grid, key=lambda t: _calibration_loss(_softmax(logits / t), truths)))
    return model


def _calibration_loss(p: np.ndarray, truths: np.ndarray) -> float:
    """Log loss of held-out rows and of one more, average row whose runner-up is right.

    The extra row keeps a faultless but small held-out set from claiming certainty.
    """
    p = np.maximum(p, 1e-300)
    return float(-np.log(p[np.arange(len(p)), truths]).sum() - np.log(np.sort(p, axis=1)[:, -2]).mean())


def predict_language(model: LanguageModel, text: Column) -> Column:
    """Struct (``lang_pred``, ``score``) for each whole text."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
