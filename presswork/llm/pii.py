"""Personal data in text: fixed patterns, and a character model that also finds what they miss.

The model is a bidirectional LSTM over characters with CRF transitions between tags. It is
trained in numpy on the spans that the patterns label.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.columns import with_text_columns
from presswork.llm.models import Adam, lowest_draws

KINDS = ("email", "ip", "card", "phone")
#: Characters in one window, and how far the next one begins after it.
WINDOW, STRIDE = 128, 64
#: Characters read on both sides of a digit or at sign.
_MARGIN = 24
_HIDDEN = 16
_TAGS = 1 + 2 * len(KINDS)

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: Least and most digits of each kind.
_DIGITS = ((0, 0), (4, 12), (14, 19), (10, 15))


def _luhn(digits: list[str]) -> bool:
    doubled = (int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _is_byte(digits: str) -> bool:
    """At most 255, whatever the number of leading zeros."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the patterns find, in order; spans of a kind never overlap."""
    spans, last = [], 0
    for found in _DOMAIN.finditer(text):
        # the name before an at sign begins after the last address
        start = found.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            spans.append((start, 0, found.end()))
            last = found.end()
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _DIGIT.findall(m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def _signs(text: str) -> np.ndarray:
    """Characters as numbers below 128; all others are one sign."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), 127).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _lstm(x: np.ndarray, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of windows ``x`` (steps, windows), and what the way back needs."""
    h = c = np.zeros((x.shape[1], _HIDDEN), dtype=np.float32)
    out, steps = np.empty((*x.shape, _HIDDEN), dtype=np.float32), []
    for t in range(len(x)):
        z = inputs[x[t]] + h @ state
        gates = _sigmoid(z[:, : 3 * _HIDDEN])
        i, f, o = np.split(gates, 3, axis=1)
        g = np.tanh(z[:, 3 * _HIDDEN :])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        steps.append((i, f, o, g, before, squashed, h))
        h = out[t] = o * squashed
    return out, steps


def _lstm_back(x: np.ndarray, steps: list, delta: np.ndarray, inputs: np.ndarray, state: np.ndarray):
    to_inputs, to_state = np.zeros_like(inputs), np.zeros_like(state)
    dh = dc = np.zeros((x.shape[1], _HIDDEN), dtype=np.float32)
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, before, squashed, h = steps[t]
        dh = dh + delta[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        to_inputs += (np.arange(len(inputs))[:, None] == x[t]).astype(np.float32) @ dz
        to_state += h.T @ dz
        dh, dc = dz @ state.T, dc * f
    return to_inputs, to_state


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _crf(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the CRF loss by tag scores and by transitions."""
    steps, n, _ = scores.shape
    ahead, behind = scores.copy(), np.zeros_like(scores)
    for t in range(1, steps):
        ahead[t] += _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    by_score = np.exp(ahead + behind - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
    np.subtract.at(by_score, (np.arange(steps)[:, None], np.arange(n), tags), 1)
    np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    return by_score / n, pairs / n


def _viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    best, back = scores[0], np.empty(scores.shape, dtype=np.int8)
    for t in range(1, len(scores)):
        step = best[:, :, None] + moves
        back[t] = step.argmax(axis=1)
        best = step.max(axis=1) + scores[t]
    tags = np.empty(scores.shape[:2], dtype=np.int64)
    tags[-1] = best.argmax(axis=1)
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = back[t][np.arange(len(best)), tags[t]]
    return tags


class CharacterTagger:
    """Weights of the model: both directions, the output layer and the transitions."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.weights = {
            "in_right": normal(128, 4 * _HIDDEN), "state_right": normal(_HIDDEN, 4 * _HIDDEN),
            "in_left": normal(128, 4 * _HIDDEN), "state_left": normal(_HIDDEN, 4 * _HIDDEN),
            "out": normal(2 * _HIDDEN, _TAGS), "bias": np.zeros(_TAGS, np.float32), "moves": normal(_TAGS, _TAGS),
        }

    def _forward(self, x: np.ndarray):
        w = self.weights
        right, steps_right = _lstm(x, w["in_right"], w["state_right"])
        left, steps_left = _lstm(x[::-1], w["in_left"], w["state_left"])
        hidden = np.concatenate([right, left[::-1]], axis=2)
        return hidden, hidden @ w["out"] + w["bias"], steps_right, steps_left

    def tag(self, windows: np.ndarray) -> np.ndarray:
        """Most likely tags of rows of characters."""
        return _viterbi(self._forward(windows.T)[1], self.weights["moves"]).T

    def fit(self, windows: np.ndarray, tags: np.ndarray, epochs: int, batch: int = 50) -> None:
        adam, w, rng = Adam(self.weights, 0.02), self.weights, np.random.default_rng(1)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for start in range(0, len(order), batch):
                rows = order[start : start + batch]
                x, y = windows[rows].T, tags[rows].T
                hidden, scores, steps_right, steps_left = self._forward(x)
                by_score, moves = _crf(scores, w["moves"], y)
                delta = by_score @ w["out"].T
                right = _lstm_back(x, steps_right, delta[:, :, :_HIDDEN], w["in_right"], w["state_right"])
                left = _lstm_back(x[::-1], steps_left, delta[::-1, :, _HIDDEN:], w["in_left"], w["state_left"])
                adam.step({
                    "in_right": right[0], "state_right": right[1], "in_left": left[0], "state_left": left[1],
                    "out": np.einsum("tnh,tnk->hk", hidden, by_score), "bias": by_score.sum(axis=(0, 1)), "moves": moves,
                })


def _tags(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    tags = np.zeros(len(text), dtype=np.int64)
    for start, kind, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def _window_starts(signs: np.ndarray) -> np.ndarray:
    """Starts of overlapping windows over all places near a digit or at sign."""
    marks = np.flatnonzero((signs >= 48) & (signs <= 57) | (signs == 64))
    near = np.unique(np.concatenate([np.maximum(marks - _MARGIN, 0) // STRIDE, (marks + _MARGIN) // STRIDE]))
    return np.unique(np.concatenate([near, np.maximum(near - 1, 0)])) * STRIDE


def _cut(signs: np.ndarray, starts: np.ndarray, fill: int) -> np.ndarray:
    padded = np.concatenate([signs, np.full(WINDOW, fill)])
    return padded[np.minimum(starts[:, None] + np.arange(WINDOW), len(padded) - 1)]


def model_spans(texts: list[str], model: CharacterTagger) -> list[list[tuple[int, int, int]]]:
    """Spans that the model finds in whole texts.

    Windows overlap by half. Each character takes its tag from the window in whose middle it
    stands most, and spans are read from the tags of the whole text, across windows.
    """
    signs = [_signs(text) for text in texts]
    starts = [_window_starts(s) for s in signs]
    windows = np.concatenate([np.zeros((0, WINDOW), np.int64), *(_cut(s, a, 10) for s, a in zip(signs, starts) if len(a))])
    tagged = np.concatenate([np.zeros((0, WINDOW), np.int64), *(model.tag(windows[i : i + 512]) for i in range(0, len(windows), 512))])
    weight = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1
    out, row = [], 0
    for text, own, at in zip(texts, signs, starts):
        tags, trust = np.zeros(len(own) + WINDOW, dtype=np.int64), np.zeros(len(own) + WINDOW, dtype=np.int64)
        for start, found in zip(at[at < len(own)], tagged[row:]):
            place = slice(start, start + WINDOW)
            better = weight > trust[place]
            tags[place][better] = found[better]
            trust[place][better] = weight[better]
        row += len(at)
        kind = (tags[: len(own)] - 1) // 2
        edges = np.flatnonzero(np.diff(kind, prepend=-1, append=-1) | np.append(tags[: len(own)] % 2 == 1, False))
        out.append([(int(a), int(kind[a]), int(b)) for a, b in zip(edges, edges[1:]) if kind[a] >= 0 and _plausible(text, a, b, kind[a])])
    return out


def _plausible(text: str, start: int, end: int, kind: int) -> bool:
    """The span holds whole words, and an at sign or as many digits as its kind has."""
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return False
    digits = len(_DIGIT.findall(text, start, end))
    return "@" in text[start + 1 : end - 1] if kind == 0 else _DIGITS[kind][0] <= digits <= _DIGITS[kind][1]


def train_tagger(docs: DataFrame, text_col: str = "text", limit: int = 200, epochs: int = 30) -> CharacterTagger | None:
    """Fit the model on windows of at most ``limit`` texts with a digit or at sign, those of the lowest hashes.

    Of each text, up to 2,048 characters around its first such sign are used, and of all
    windows the first ``2 * limit``. Without such a text there is no model (None).
    """
    text = F.col(f"`{text_col}`")
    first = F.greatest(F.regexp_instr(text, F.lit("[0-9@]")) - 512, F.lit(1))
    rows = docs.where(text.rlike("[0-9@]")).select(F.xxhash64(text).alias("draw"), F.substring(text, first, F.lit(2048)).alias("text"))
    rows = lowest_draws(rows, docs.count(), limit)
    windows, tags = [], []
    for (_, text) in rows:
        starts = _window_starts(_signs(text))
        windows.append(_cut(_signs(text), starts, 10))
        tags.append(_cut(_tags(text, pattern_spans(text)), starts, 0))
    if not windows:
        return None
    model = CharacterTagger()
    model.fit(np.concatenate(windows)[: 2 * limit], np.concatenate(tags)[: 2 * limit], epochs)
    return model


def find_personal_data(
    docs: DataFrame, model: CharacterTagger | None, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``base``, what the patterns find, and ``spans``, that and what only the model finds.

    Kinds are ``email``, ``ip``, ``card`` and ``phone``. Both columns are lists of kind, start
    and end in characters (end exclusive), by start, then kind as listed. A span of the model
    counts if it overlaps none of the patterns'. Whole texts are read, but the model only looks
    near digits and at signs, as all kinds have one. Null and empty texts have empty lists.
    Input columns named like an added one are replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    name = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]

    def search(texts: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in texts.to_pylist()]
        base = [pattern_spans(t) if t else [] for t in texts]
        every = list(base)
        held = [i for i, t in enumerate(texts) if t]
        if model and held:
            for i, found in zip(held, model_spans([texts[i] for i in held], model)):
                more = [s for s in found if all(s[2] <= a or s[0] >= b for a, _, b in base[i])]
                every[i] = sorted(base[i] + more)
        return [pa.array(map(name, base), type=kind), pa.array(map(name, every), type=kind)]

    list_of = "array<struct<kind:string,start:long,end:long>>"
    columns = list(docs.columns if keep is None else keep)
    text = F.col(f"`{text_col}`")
    probed = docs.withColumn("probed_", F.when(text.rlike("[0-9@]"), text))
    return with_text_columns(probed, "probed_", f"base {list_of}, spans {list_of}", search, columns)


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_tagger(docs), keep=["doc_id"])
    places = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(places("base"), 256).alias("base_sha256"),
        places("spans").alias("spans"),
    )
