"""Language identification with a convolutional network over bytes, trained in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.columns import with_text_columns
from presswork.llm.models import Adam, lowest_draws
from presswork.llm.textblock import LOWER, blocks

#: Bytes in one window.
WINDOW = 256
_WIDTHS = (2, 3, 4)
_SPAN = max(_WIDTHS)
_FILTERS = 12
_DEPTH = 8

#: Letters in lower case, and parts of longer characters, count; all other bytes are one sign.
_SIGNS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)


@dataclass
class LanguageModel:
    """Languages and weights: byte vectors, filters of several widths and the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def kernel(self) -> np.ndarray:
        """All filters as one matrix over the vectors of ``_SPAN`` consecutive bytes."""
        rows = [np.pad(self.weights[f"filter{w}"], ((0, _SPAN - w), (0, 0), (0, 0))) for w in _WIDTHS]
        return np.concatenate([r.reshape(_SPAN * _DEPTH, _FILTERS).T for r in rows])

    def window_scores(self, windows: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        """Probability of each language for rows of ``WINDOW`` bytes."""
        flat = windows.ravel()
        vectors = np.zeros((_SPAN * _DEPTH, len(flat)), dtype=np.float32)
        for i, row in enumerate(np.ascontiguousarray(self.weights["bytes"].T)):
            np.take(row, flat, out=vectors[i], mode="clip")
        for j in range(1, _SPAN):
            vectors[j * _DEPTH : (j + 1) * _DEPTH, :-j] = vectors[:_DEPTH, j:]
        pooled = (kernel @ vectors).reshape(len(kernel), *windows.shape)[:, :, : WINDOW - _SPAN + 1].max(axis=2)
        hidden = np.maximum(pooled.T + self.weights["bias"], 0)
        return _softmax(hidden @ self.weights["out"] + self.weights["out_bias"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a block in windows, the last of each filled up with blanks, and windows per text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    out = np.full(int(counts.sum()) * WINDOW, 32, dtype=np.uint8)
    shift = (np.cumsum(counts) - counts) * WINDOW - offsets[:-1]
    out[np.arange(len(data)) + np.repeat(shift, sizes)] = _SIGNS[data]
    return out.reshape(-1, WINDOW), counts


def fit(texts: list[str], languages: list[str], epochs: int = 12, batch: int = 64, seed: int = 5) -> LanguageModel:
    """Train on whole texts of known language; each of their windows is one example."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    windows, labels = [], []
    for row, data, offsets in blocks(pa.array(texts, type=pa.string())):
        cut, counts = _cut_windows(data, offsets)
        windows.append(cut)
        labels.append(np.repeat([names.index(x) for x in languages[row : row + len(counts)]], counts))
    x, y = np.concatenate(windows), np.concatenate(labels).astype(np.int64)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    weights = {f"filter{w}": normal(w, _DEPTH, _FILTERS, scale=0.3) for w in _WIDTHS}
    size = _FILTERS * len(_WIDTHS)
    weights |= {"bytes": normal(256, _DEPTH, scale=0.5), "bias": np.zeros(size, np.float32)}
    weights |= {"out": normal(size, len(names), scale=0.2), "out_bias": np.zeros(len(names), np.float32)}
    adam = Adam(weights, 0.01)
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), batch):
            rows = order[start : start + batch]
            adam.step(_gradients(weights, x[rows], y[rows]))
    return LanguageModel(names, weights)


def _gradients(weights: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    vectors = weights["bytes"][x]
    rows = np.arange(len(x))[:, None]
    pooled, places = [], []
    for w in _WIDTHS:
        size = x.shape[1] - _SPAN + 1
        total = sum(vectors[:, j : j + size] @ weights[f"filter{w}"][j] for j in range(w))
        places.append(total.argmax(axis=1))
        pooled.append(total.max(axis=1))
    before = np.concatenate(pooled, axis=1) + weights["bias"]
    hidden = np.maximum(before, 0)
    delta = _softmax(hidden @ weights["out"] + weights["out_bias"])
    delta[np.arange(len(y)), y] -= 1
    delta /= len(y)
    back = (delta @ weights["out"].T) * (before > 0)
    found = {"out": hidden.T @ delta, "out_bias": delta.sum(axis=0), "bias": back.sum(axis=0)}
    by_byte = np.zeros_like(weights["bytes"])
    for i, w in enumerate(_WIDTHS):
        part = back[:, i * _FILTERS : (i + 1) * _FILTERS]
        own = np.zeros_like(weights[f"filter{w}"])
        for j in range(w):
            at = places[i] + j
            own[j] = np.einsum("nf,nfd->df", part, vectors[rows, at])
            np.add.at(by_byte, x[rows, at], part[:, :, None] * weights[f"filter{w}"][j].T[None])
        found[f"filter{w}"] = own
    return found | {"bytes": by_byte}


def train_language_model(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", limit: int = 3000, chars: int = 1024
) -> LanguageModel | None:
    """Fit a model on at most ``limit`` labelled texts, of each a stretch of ``chars`` characters.

    The texts are those of the lowest hashes, copies of one text counting once, so the choice doesn't depend on the order of
    rows, and the stretch begins at a place drawn from the same hash. Rows without label or
    letters teach nothing; without any labelled text there is no model (None).
    """
    text = F.col(f"`{text_col}`")
    room = F.greatest(F.length(text) - chars, F.lit(0)) + 1
    rows = (
        labelled.where(F.col(f"`{label_col}`").isNotNull() & text.rlike(r"\p{L}"))
        .select(
            F.xxhash64(text).alias("draw"),
            F.substring(text, (F.pmod(F.xxhash64(text), room) + 1).cast("int"), F.lit(chars)).alias("text"),
            F.col(f"`{label_col}`").cast("string").alias("label"),
        )
    )
    rows = lowest_draws(rows, labelled.count(), limit)
    return fit([r.text for r in rows], [r.label for r in rows]) if rows else None


def identify_language(
    docs: DataFrame, model: LanguageModel | None, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add the language of every whole text (``lang_pred``) and how sure it is (``score``, 0 to 1).

    The text is cut into windows of ``WINDOW`` bytes; the language with the highest mean
    probability over all windows wins, ties going to the first by name. A text that is null
    or has no letter gets ``und`` and 0, as does every text without a model. Columns of the
    input named like an added one are replaced; other columns play no part.
    """
    kernel = model.kernel() if model else None

    def guess(texts: pa.Array) -> list[pa.Array]:
        names, scores = [], []
        for _, data, offsets in blocks(texts, 1 << 16):
            windows, counts = _cut_windows(data, offsets)
            sums = np.zeros((len(counts) + 1, len(model.languages) if model else 1))
            if model and len(windows):
                found = np.concatenate([model.window_scores(windows[i : i + 64], kernel) for i in range(0, len(windows), 64)])
                full = np.flatnonzero(counts)
                sums[full] = np.add.reduceat(found, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.float64) / counts[full, None]
            best = sums[:-1].argmax(axis=1)
            names += [model.languages[i] if model else "und" for i in best]
            scores.append(sums[np.arange(len(best)), best])
        return [pa.array(names, type=pa.string()), pa.array(np.minimum(np.concatenate([*scores, np.zeros(0)]), 1.0))]

    named = with_text_columns(
        docs.withColumn("has_letter_", F.coalesce(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.lit(False))),
        text_col, "lang_pred string, score double", guess, None if keep is None else [*keep, "has_letter_"],
    )
    return named.withColumns({
        "lang_pred": F.when(F.col("has_letter_"), F.col("lang_pred")).otherwise("und"),
        "score": F.when(F.col("has_letter_") & (F.col("lang_pred") != "und"), F.col("score")).otherwise(0.0),
    }).drop("has_letter_")


def held_out(id_col: str = "doc_id"):
    """True for the quarter of documents that training never sees."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every row of ``documents``, learned from those that aren't held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
