"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over a window's bytes, each filter keeps its
strongest answer, and a softmax layer turns these into a probability for each
language. The network is trained here with numpy on labelled texts; a text is
cut into windows of fixed length, all of which are judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareshift.llm.common import stored

#: Bytes of a window. Shorter ones are filled with zeros.
WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 6
#: Windows that are worked on together.
BATCH = 48
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages and the network's weights: byte vectors, filters with offsets, and the softmax layer."""

    languages: list[str]
    bytes_in: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def _answers(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's answer at every place, and the stretches of byte vectors they saw."""
        vectors = self.bytes_in[windows]
        widest, places = max(WIDTHS), windows.shape[1] - max(WIDTHS) + 1
        seen = np.concatenate([vectors[:, i : i + places] for i in range(widest)], axis=2)
        return (seen.reshape(-1, seen.shape[2]) @ self.filters).reshape(len(windows), places, -1), seen

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.offsets, 0) @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of language probabilities for each row of window bytes."""
        parts = [self._softmax(self._answers(windows[i : i + BATCH])[0].max(axis=1)) for i in range(0, len(windows), BATCH)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def judge(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and probability of each text, averaged over its windows by their length."""
        encoded = [t.lower().encode("utf-8", "replace") for t in texts]
        counts = [max(1, -(-len(t) // WINDOW)) for t in encoded]
        windows = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(encoded, counts)), np.uint8).reshape(-1, WINDOW)
        starts = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(int)
        weights = np.maximum((windows != 0).sum(axis=1, keepdims=True), 1)
        mean = np.add.reduceat(self.probabilities(windows) * weights, starts) / np.add.reduceat(weights, starts)
        best = mean.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip(mean[np.arange(len(best)), best], 0, 1).astype(float).tolist()


def _filter_mask() -> np.ndarray:
    """Filters see as many bytes as they are wide."""
    mask = np.zeros((max(WIDTHS) * EMBEDDING, len(WIDTHS) * FILTERS), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
    return mask


def train(texts: list[str], labels: list[str], passes: int = 12, rate: float = 0.01, seed: int = 5) -> LanguageModel:
    """A network fitted to texts of about a window's length by gradient descent (Adam). Same input, same network."""
    languages = sorted(set(labels))
    rng, mask = np.random.default_rng(seed), _filter_mask()
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    model = LanguageModel(
        languages,
        draw(256, EMBEDDING, scale=0.5),
        draw(*mask.shape, scale=0.3) * mask,
        np.zeros(mask.shape[1], np.float32),
        draw(mask.shape[1], len(languages), scale=0.2),
        np.zeros(len(languages), np.float32),
    )
    windows = np.stack([np.frombuffer(t.lower().encode("utf-8", "replace")[:WINDOW].ljust(WINDOW, b"\0"), np.uint8) for t in texts])
    wanted = np.array([languages.index(x) for x in labels])
    weights = [model.bytes_in, model.filters, model.offsets, model.out, model.bias]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for number in range(passes):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            step += 1
            for i, slope in enumerate(_slopes(model, windows[chosen], wanted[chosen], mask)):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (slope * slope - square[i])
                pace = rate * (1 - number / passes)
                weights[i] -= pace * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-7)
    return model


def _slopes(model: LanguageModel, windows: np.ndarray, wanted: np.ndarray, mask: np.ndarray) -> list[np.ndarray]:
    """Slopes of the mean cross entropy by each of the model's weights, in their order."""
    answers, seen = model._answers(windows)
    places, rows = answers.argmax(axis=1), np.arange(len(windows))
    pooled = answers.max(axis=1)
    hidden = np.maximum(pooled + model.offsets, 0)
    error = model._softmax(pooled)
    error[rows, wanted] -= 1
    error /= len(windows)
    back = (error @ model.out.T) * (hidden > 0)
    strongest = seen[rows[:, None], places]
    filters = np.einsum("nf,nfk->kf", back, strongest) * mask
    by_byte = (back[:, :, None] * model.filters.T[None]).reshape(len(windows), -1, max(WIDTHS), EMBEDDING)
    vectors = np.zeros_like(model.bytes_in)
    read = windows[rows[:, None, None], places[:, :, None] + np.arange(max(WIDTHS))]
    np.add.at(vectors, read, by_byte)
    return [vectors, filters, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def labelled_windows(docs: DataFrame, text_column: str = "text", language_column: str = "lang", most: int = 1500) -> pd.DataFrame:
    """A sample of about ``most`` windows for each language (and never over twice that), from all over the labelled texts.

    Texts are chosen, and a place in each, by a hash of the text, so reruns
    agree. Copies of a text count once for a language, however many there are.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).where(r"language is not null and text rlike '\\p{L}'")
    texts = texts.withColumn("mark", F.xxhash64(F.lit(1), "text"))
    counts = stored(texts.select("language", "mark").distinct().groupBy("language").agg(F.count("*").alias("n")), "languages")
    picked = F.pmod("mark", F.lit(1_000_000)) < F.lit(1_000_000.0) * most / F.col("n")
    start = F.pmod(F.xxhash64(F.lit(2), "text"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1)
    found = texts.join(counts, "language").where(picked).select("language", "mark", F.substring("text", start.cast("int") + 1, F.lit(WINDOW)).alias("text")).distinct()
    place = F.row_number().over(Window.partitionBy("language").orderBy("mark", "text"))
    return found.withColumn("place", place).where(F.col("place") <= 2 * most).select("language", "text").toPandas().sort_values(["language", "text"])


def fit(docs: DataFrame, text_column: str = "text", language_column: str = "lang", most: int = 1500) -> LanguageModel | None:
    """A model of the languages in ``docs``, or None if no text has a letter and a language.

    Learns from a bounded sample (``labelled_windows``), whatever the size of ``docs``.
    """
    sample = labelled_windows(docs, text_column, language_column, most)
    return train(sample["text"].tolist(), sample["language"].tolist()) if len(sample) else None


def identified(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score`` (the probability of that language, 0 to 1).

    Defined results: a text that is NULL or has no letter is ``und`` with score
    0, as is every text without a model; repeated rows each get a row; an empty
    table gives an empty result; other columns are ignored.
    """

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = texts.notna().to_numpy() if model else np.zeros(len(texts), bool)
            result = pd.DataFrame({"lang_pred": UNKNOWN, "score": np.zeros(len(texts))}, dtype=object)
            if known.any():
                result.loc[known, "lang_pred"], result.loc[known, "score"] = model.judge(texts[known].tolist())
            yield result.astype({"score": float})

    lettered = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    return docs.select(F.col(id_column).alias("id"), judge(lettered).alias("found")).select(F.col("id").alias(id_column), "found.lang_pred", "found.score")
