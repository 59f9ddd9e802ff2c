"""Toxicity scores from a bidirectional gated recurrent network with attention.

A text is cut into windows of 24 words, each overlapping the next by half. A
word enters the network as a learned word vector plus the mean vector of its
letter runs (four characters, word ends included), so unseen forms of a known
stem are recognised. Two gated recurrent layers read each window in both directions,
attention pools their states, and a text scores as its worst window.

Only texts are inputs. Labels mark whole texts, so training alternates: score
the windows, then learn from the highest window of each text and some others.
The network is fitted on the Spark driver on a bounded sample of labelled texts;
all windows of all texts are scored in tasks. Null and wordless texts score 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costshare.sources.tables import read_table

WINDOW, STEP = 24, 12
WORDS, RUNS, WIDTH, UNITS = 1 << 13, 1 << 15, 12, 8
RUN_LETTERS = 4
TRAINING_TEXTS = 4_000
TRAINING_CHARS = 6_000
THRESHOLD = 0.7
RATE, TABLE_RATE, TABLE_DECAY = 0.01, 8.0, 0.03  # of learning; for the word and letter-run vectors relative to the rest
SEED = 11


def word_windows(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, windows of word numbers (0: padding) and each window's text."""
    words = pc.list_flatten(lists := pc.split_pattern_regex(pc.utf8_lower(pa.array(texts, pa.large_string())), r"[^\p{L}\p{N}]+"))
    owner = pc.list_parent_indices(lists).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    ids = coded.indices.to_numpy().astype(np.int32) + 1
    lengths = np.bincount(owner, minlength=len(texts))
    starts = np.cumsum(lengths) - lengths
    count = np.where(lengths > 0, 1 + -(-np.maximum(lengths - WINDOW, 0) // STEP), 0)
    text = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = number[:, None] * STEP + np.arange(WINDOW)
    inside = at < lengths[text][:, None]
    padded = np.append(ids, np.int32(0))
    windows = np.where(inside, padded[np.where(inside, starts[text][:, None] + at, len(ids))], 0)
    return coded.dictionary.to_pylist(), windows, text


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets, and letter-run buckets with the start of each word's part."""
    letters = np.frombuffer("".join(f"^{w}$" for w in words).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    starts = np.cumsum(sizes) - sizes
    mixed = letters * np.uint64(0x9E3779B97F4A7C15)
    run = mixed.copy()
    for k in range(1, RUN_LETTERS):
        run[:-k] = run[:-k] * np.uint64(31) + mixed[k:]
    whole = np.add.reduceat(mixed * (np.arange(len(letters), dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64) + np.uint64(1)) ** np.uint64(3), starts)
    # Runs that would reach into the next word are left out; short words keep their first.
    kept = np.maximum(sizes - RUN_LETTERS + 1, 1)
    first = np.cumsum(kept) - kept
    at = np.repeat(starts - first, kept) + np.arange(kept.sum())
    bucket = lambda h, n: ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)).astype(np.int64) % n
    return bucket(whole, WORDS), bucket(run[at], RUNS), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _sum_rows(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """A table of ``n`` rows, each the sum of the ``rows`` that ``at`` sends there."""
    width = rows.shape[1]
    cells = (at[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), n * width).reshape(n, width).astype(np.float32)


class ToxicityNetwork:
    """The network with its parameters, forward pass and training step."""

    def __init__(self, seed: int = SEED):
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"word": normal(WORDS, WIDTH, scale=0.05), "run": normal(RUNS, WIDTH, scale=0.05)}
        for d in "fb":
            self.p |= {
                f"in_{d}": normal(WIDTH, 3 * UNITS, scale=0.4), f"re_{d}": normal(UNITS, 3 * UNITS, scale=0.3),
                f"bias_{d}": np.zeros(3 * UNITS, np.float32),
            }
        self.p |= {"look": normal(2 * UNITS, scale=0.3), "out": normal(2 * UNITS, scale=0.3), "base": np.full(1, -2, np.float32)}
        self.scale = (1.0, 0.0)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def embed(self, words: list[str]) -> tuple[np.ndarray, tuple]:
        """A vector per word, preceded by a zero vector for padding."""
        features = whole, runs, first = word_features(words)
        counts = np.diff(np.append(first, len(runs)))[:, None]
        vectors = self.p["word"][whole] + np.add.reduceat(self.p["run"][runs], first) / counts
        return np.vstack([np.zeros((1, WIDTH), np.float32), vectors]), features

    def _read(self, vectors: np.ndarray, windows: np.ndarray, d: str, trace: list | None) -> np.ndarray:
        """States of one direction, by position."""
        inputs = vectors @ self.p[f"in_{d}"] + self.p[f"bias_{d}"]
        inner, h = self.p[f"re_{d}"], np.zeros((len(windows), UNITS), np.float32)
        states = np.empty((WINDOW, len(windows), UNITS), np.float32)
        for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
            x = inputs[windows[:, t]]
            gates = _sigmoid(x[:, : 2 * UNITS] + h @ inner[:, : 2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(x[:, 2 * UNITS :] + (reset * h) @ inner[:, 2 * UNITS :])
            if trace is not None:
                trace.append((t, h, keep, reset, new))
            h = states[t] = keep * h + (1 - keep) * new
        return states

    def forward(self, vectors: np.ndarray, windows: np.ndarray, traces: dict | None = None) -> tuple[np.ndarray, tuple]:
        """The logit of every window."""
        states = np.concatenate([self._read(vectors, windows, d, traces.setdefault(d, []) if traces is not None else None) for d in "fb"], axis=2)
        weight = np.where(windows.T > 0, states @ self.p["look"], -30)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        return pooled @ self.p["out"] + self.p["base"], (states, weight, pooled)

    def learn(self, words: list[str], windows: np.ndarray, labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One Adam step on the weighted log loss of the windows."""
        vectors, (whole, runs, first) = self.embed(words)
        traces: dict = {}
        logits, (states, weight, pooled) = self.forward(vectors, windows, traces)
        error = ((_sigmoid(logits) - labels) * weights / weights.sum()).astype(np.float32)
        g = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = (states * d_pooled).sum(2)
        d_look = weight * (d_weight - (weight * d_weight).sum(0))
        g["look"] = np.tensordot(d_look, states, 2)
        d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        d_vectors = np.zeros_like(vectors)
        for n, d in enumerate("fb"):
            inner, d_inner = self.p[f"re_{d}"], np.zeros_like(self.p[f"re_{d}"])
            steps = np.empty((len(windows), WINDOW, 3 * UNITS), np.float32)
            d_h = np.zeros((len(windows), UNITS), np.float32)
            for t, h, keep, reset, new in reversed(traces[d]):
                d_h = d_h + d_states[t, :, n * UNITS : (n + 1) * UNITS]
                d_new = d_h * (1 - keep) * (1 - new**2)
                d_reset_h = d_new @ inner[:, 2 * UNITS :].T
                d_gates = np.hstack([d_h * (h - new) * keep * (1 - keep), d_reset_h * h * reset * (1 - reset)])
                d_inner[:, : 2 * UNITS] += h.T @ d_gates
                d_inner[:, 2 * UNITS :] += (reset * h).T @ d_new
                steps[:, t] = np.hstack([d_gates, d_new])
                d_h = d_h * keep + d_reset_h * reset + d_gates @ inner[:, : 2 * UNITS].T
            d_inputs = _sum_rows(windows.ravel(), steps.reshape(-1, 3 * UNITS), len(vectors))
            g |= {f"re_{d}": d_inner, f"in_{d}": vectors.T @ d_inputs, f"bias_{d}": d_inputs.sum(0)}
            d_vectors += d_inputs @ self.p[f"in_{d}"].T
        counts = np.diff(np.append(first, len(runs)))
        shared = np.repeat(d_vectors[1:] / counts[:, None], counts, axis=0)
        g |= {"word": _sum_rows(whole, d_vectors[1:], WORDS), "run": _sum_rows(runs, shared, RUNS)}
        self.steps += 1
        for k, (m, v) in self.moments.items():
            m += 0.1 * (g[k] - m)
            v += 0.01 * (g[k] ** 2 - v)
            step = m / (1 - 0.9**self.steps) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-6)
            table = k in ("word", "run")
            self.p[k] -= (rate * (TABLE_RATE * (step + TABLE_DECAY * self.p[k]) if table else step)).astype(np.float32)

    def worst(self, texts: list[str]) -> np.ndarray:
        """The logit of every text's worst window."""
        worst = np.full(len(texts), -np.inf)
        words, windows, text = word_windows(texts)
        if words:
            vectors, _ = self.embed(words)
            for at in range(0, len(windows), 8192):
                part = slice(at, at + 8192)
                np.maximum.at(worst, text[part], self.forward(vectors, windows[part])[0])
        return worst

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        slope, shift = self.scale
        return _sigmoid(slope * self.worst(texts) + shift)

    def calibrate(self, texts: list[str], toxic: np.ndarray) -> None:
        """Fit the logistic curve from worst windows to labels of texts that were not trained on."""
        x = self.worst(texts)
        y, x = toxic[np.isfinite(x)] > 0, x[np.isfinite(x)]
        if not 0 < y.sum() < len(y):
            return
        target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
        inputs, fit = np.stack([x, np.ones(len(x))], 1), np.array([1.0, 0.0])
        for _ in range(30):
            p = _sigmoid(inputs @ fit)
            bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(2)
            fit = fit + np.clip(np.linalg.solve(bend, inputs.T @ (target - p) - 0.1 * (fit - [1, 0])), -1, 1)
        if fit[0] > 0:
            self.scale = float(fit[0]), float(fit[1])


def train(texts: list[str], toxic: np.ndarray, steps: int = 300, batch: int = 1024) -> ToxicityNetwork:
    """A network fitted on labelled texts with about ``steps`` updates; small samples are passed over more often.

    Every fifth text is kept from training and calibrates the scores.
    """
    network, rng = ToxicityNetwork(), np.random.default_rng(SEED)
    kept = np.arange(len(texts)) % 5 == 4
    test, test_toxic = [t for t, k in zip(texts, kept) if k], toxic[kept]
    texts, toxic = [t for t, k in zip(texts, kept) if not k], toxic[~kept]
    words, windows, text = word_windows(texts)
    if not words:
        return network
    labels = toxic[text].astype(np.float32)
    passes = int(np.clip(steps * batch / (0.3 * len(windows)), 5, 40))
    for n in range(passes):
        vectors, _ = network.embed(words)
        logits = np.concatenate([network.forward(vectors, windows[i : i + 8192])[0] for i in range(0, len(windows), 8192)])
        order = np.lexsort((-logits + (n == 0) * rng.normal(0, 9, len(logits)), text))
        place = np.empty(len(order), int)
        place[order] = np.arange(len(order)) - np.searchsorted(text, text[order])
        # Toxic texts teach with their highest windows, clean ones with those and a few at random.
        sizes = np.bincount(text, minlength=len(texts))[text]
        highest = place < np.maximum(1, sizes // (4 if n < passes // 3 else 8))
        chosen = np.flatnonzero(highest | ((labels == 0) & (rng.random(len(text)) < 0.15)))
        rng.shuffle(chosen)
        rise = max(1.0, (labels[chosen] == 0).sum() / max(1, (labels[chosen] == 1).sum()) / 3)
        size = int(np.clip(len(chosen) // 8, 64, batch))
        for at in range(0, len(chosen), size):
            part = chosen[at : at + size]
            used, local = np.unique(np.append(windows[part], 0), return_inverse=True)
            weights = np.where(labels[part] > 0, rise, 1).astype(np.float32)
            network.learn([words[i - 1] for i in used[1:]], local[:-1].reshape(-1, WINDOW), labels[part], weights, RATE if n < 0.7 * passes else 0.3 * RATE)
    network.calibrate(test, test_toxic)
    network.moments = {}
    return network


def labelled_sample(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS, chars: int = TRAINING_CHARS) -> pd.DataFrame:
    """At most ``limit`` labelled texts of at most ``chars`` code points, both bounds on what training reads.

    The sample is the same on every run: the texts with the smallest hashes. A repeated text counts
    once, as toxic if any of its labels says so.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = documents.join(known, "doc_id").where(F.length("text").between(1, chars)).select(F.xxhash64("text").alias("hash"), "text", "toxic")
    # The last hash is found in tasks, so no more than the sample itself reaches the driver.
    last = rows.select("hash").distinct().orderBy("hash").limit(limit).agg(F.max("hash")).first()[0]
    chosen = rows.where(F.col("hash") <= last).groupBy("hash").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
    return chosen.toPandas().sort_values("hash", ignore_index=True)[["text", "toxic"]]


def score_toxicity(documents: DataFrame, network: ToxicityNetwork, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``documents`` with the score of each text in ``into``; an existing column of that name is replaced."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            filled = [t or "" for t in texts]
            yield pd.Series(np.concatenate([network.score(filled[i : i + 500]) for i in range(0, len(filled), 500)] or [np.zeros(0)]))

    return documents.withColumn(into, score(F.col(text)))


def may_learn_from(key: str = "doc_id"):
    """Rows whose labels may be used for training; the others are held out."""
    return F.crc32(F.col(key).cast("string")) % 3 != 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and verdict of every document, by a network that never saw the held-out third."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = labelled_sample(documents.where(may_learn_from()), read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(documents, train(sample["text"].tolist(), sample["toxic"].to_numpy()), into="score")
    return scored.select(
        "doc_id", F.coalesce(~may_learn_from(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
