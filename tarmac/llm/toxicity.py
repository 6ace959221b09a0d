"""Toxicity scores from a small recurrent network over words and their characters.

A word's input is its own embedding next to the mean embedding of its character
trigrams, so unseen spellings still count. A gated recurrent network reads each window
of words in both directions, attention pools its states, and a linear layer gives the
window's score. All overlapping windows of the whole text are scored; the highest
decides, through a logistic curve fitted on the training texts.

The network is trained with numpy on a bounded sample of labelled texts, where the
windows of a text carry its label.

Edge cases: a null, empty or wordless text gets the score of an empty window; null
labels are left out; equal texts get equal scores; without both labels in the training
rows every text gets the share of toxic ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import ALNUM, WordBatch, slices

WINDOW, STRIDE = 48, 24
WORD_SLOTS, CHAR_SLOTS, WIDTH, STATE = 1 << 15, 1 << 12, 8, 12
#: Labelled texts of each class that the network is trained on, about as many at most.
TRAINING_TEXTS = 1500
TRAINING_STEPS = 200
BATCH_WINDOWS = 256


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Words:
    """The distinct words of some texts, and the windows over them."""

    def __init__(self, texts: list[str | None]):
        batch = WordBatch(texts, ALNUM)
        distinct, example, inverse = np.unique(batch.hashes(), return_index=True, return_inverse=True)
        self.word_slots = (distinct >> np.uint64(40)).astype(np.int64) % WORD_SLOTS
        letters = np.where(ALNUM[batch.buffer], batch.buffer | 32 * (batch.buffer < 128), 0).astype(np.int64)
        padded = np.concatenate([[0], letters, [0]])
        trigrams = (padded[:-2] * 961 + padded[1:-1] * 31 + padded[2:] * 7919) % CHAR_SLOTS
        starts, sizes = batch.starts[example], (batch.ends - batch.starts)[example]
        self.char_offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.char_slots = trigrams[np.repeat(starts - self.char_offsets[:-1], sizes) + np.arange(self.char_offsets[-1])]
        counts = batch.counts()
        windows = 1 + np.maximum(-(-(counts - WINDOW) // STRIDE), 0)
        #: Windows of text i are first[i] .. first[i + 1].
        self.first = np.concatenate([[0], np.cumsum(windows)])
        nth = np.arange(self.first[-1]) - np.repeat(self.first[:-1], windows)
        last = np.repeat(np.maximum(counts - WINDOW, 0), windows)
        starts = np.repeat(batch.first[:-1], windows) + np.minimum(nth * STRIDE, last)
        places = starts[:, None] + np.arange(WINDOW)
        self.filled = places < np.repeat(batch.first[1:], windows)[:, None]
        inverse = np.append(inverse, 0)
        self.windows = inverse[np.where(self.filled, places, len(inverse) - 1)]

    def __len__(self) -> int:
        return len(self.word_slots)

    def chars_of(self, words: np.ndarray):
        """Character slots of some words, and for each the place of its word in ``words``."""
        sizes = np.diff(self.char_offsets)[words]
        owner = np.repeat(np.arange(len(words)), sizes)
        before = np.cumsum(sizes) - sizes
        return self.char_slots[np.arange(len(owner)) + (self.char_offsets[words] - before)[owner]], owner, sizes


class Network:
    """Embeddings, a recurrent layer in each direction, attention and an output layer."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {"word": draw(WORD_SLOTS, WIDTH, scale=0.05), "char": draw(CHAR_SLOTS, WIDTH, scale=0.05),
                  "attend": draw(2 * STATE), "out": draw(2 * STATE), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": draw(2 * WIDTH, 3 * STATE), f"state_{side}": draw(STATE, 3 * STATE),
                       f"bias_{side}": np.zeros(3 * STATE, np.float32)}
        #: Slots that enough training texts have; the others say nothing.
        self.known = {"word": np.ones(WORD_SLOTS, bool), "char": np.ones(CHAR_SLOTS, bool)}
        self.slope, self.shift = 1.0, 0.0

    def inputs(self, words: Words, chosen: np.ndarray):
        slots, owner, sizes = words.chars_of(chosen)
        if len(owner):
            chars = np.add.reduceat(self.p["char"][slots], np.cumsum(sizes) - sizes) / sizes[:, None]
        else:
            chars = np.zeros((len(chosen), WIDTH), np.float32)
        return np.hstack([self.p["word"][words.word_slots[chosen]], chars]).astype(np.float32)

    def _read(self, side: str, projected, windows, filled, keep=None):
        """States of one direction after each word, for all windows."""
        state = np.zeros((len(windows), STATE), np.float32)
        states = np.zeros((WINDOW, len(windows), STATE), np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            given, own = projected[windows[:, t]], state @ self.p[f"state_{side}"]
            gates = _sigmoid(given[:, :2 * STATE] + own[:, :2 * STATE])
            update, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(given[:, 2 * STATE:] + reset * own[:, 2 * STATE:])
            if keep is not None:
                keep.append((t, state, update, reset, new, own[:, 2 * STATE:]))
            state = np.where(filled[:, t, None], new + update * (state - new), state)
            states[t] = state
        return states

    def _pool(self, states, filled):
        weight = np.where(filled.T, np.exp(np.clip(states @ self.p["attend"], -30, 30)), 0)
        weight = weight / np.maximum(weight.sum(axis=0), 1e-9)
        return weight, np.einsum("tb,tbh->bh", weight, states)

    def window_logits(self, words: Words) -> np.ndarray:
        if not len(words):
            return np.repeat(self.p["bias"], len(words.windows))
        given = self.inputs(words, np.arange(len(words)))
        tables = {side: given @ self.p[f"in_{side}"] + self.p[f"bias_{side}"] for side in "fb"}
        out = []
        for lo in range(0, len(words.windows), 2048):
            windows, filled = words.windows[lo:lo + 2048], words.filled[lo:lo + 2048]
            states = np.concatenate([self._read(side, tables[side], windows, filled) for side in "fb"], axis=2)
            out.append(self._pool(states, filled)[1] @ self.p["out"] + self.p["bias"])
        return np.concatenate(out)

    def text_logits(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each text."""
        words = Words(texts)
        return np.maximum.reduceat(self.window_logits(words), words.first[:-1])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        # The last digits depend on the texts that are scored together; without them, equal texts get equal scores.
        return _sigmoid(self.slope * self.text_logits(texts).astype(np.float64).round(3) + self.shift)

    def gradients(self, words: Words, windows, filled, labels) -> dict:
        chosen, local = np.unique(windows, return_inverse=True)
        windows = local.reshape(windows.shape)
        given, kept = self.inputs(words, chosen), {"f": [], "b": []}
        states = np.concatenate([self._read(side, given @ self.p[f"in_{side}"] + self.p[f"bias_{side}"],
                                            windows, filled, kept[side]) for side in "fb"], axis=2)
        weight, pooled = self._pool(states, filled)
        error = ((_sigmoid(pooled @ self.p["out"] + self.p["bias"]) - labels) / len(labels)).astype(np.float32)
        grad = {"out": error @ pooled, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weight = np.einsum("tbh,bh->tb", states, to_pooled)
        to_logit = weight * (to_weight - (weight * to_weight).sum(axis=0))
        grad["attend"] = np.einsum("tb,tbh->h", to_logit, states)
        to_states = weight[:, :, None] * to_pooled + to_logit[:, :, None] * self.p["attend"]
        to_given = np.zeros_like(given)
        for k, side in enumerate("fb"):
            inner, to_state = self.p[f"state_{side}"], np.zeros((len(windows), STATE), np.float32)
            grad[f"state_{side}"] = np.zeros_like(inner)
            to_projected = np.zeros((WINDOW, len(windows), 3 * STATE), np.float32)
            for t, state, update, reset, new, own in reversed(kept[side]):
                to_state = to_state + to_states[t, :, k * STATE:(k + 1) * STATE]
                live = np.where(filled[:, t, None], to_state, 0)
                to_new = live * (1 - update) * (1 - new * new)
                to_gates = np.hstack([live * (state - new) * update * (1 - update), to_new * own * reset * (1 - reset)])
                to_own = np.hstack([to_gates, to_new * reset])
                grad[f"state_{side}"] += state.T @ to_own
                to_projected[t] = np.hstack([to_gates, to_new])
                to_state = to_state - live + live * update + to_own @ inner.T
            to_projected = to_projected.reshape(-1, 3 * STATE)
            read = windows.T.ravel()
            grad[f"in_{side}"], grad[f"bias_{side}"] = given[read].T @ to_projected, to_projected.sum(axis=0)
            np.add.at(to_given, read, to_projected @ self.p[f"in_{side}"].T)
        slots, owner, sizes = words.chars_of(chosen)
        for name, at, value in (("word", words.word_slots[chosen], to_given[:, :WIDTH]),
                                ("char", slots, (to_given[:, WIDTH:] / np.maximum(sizes, 1)[:, None])[owner])):
            grad[name] = np.zeros_like(self.p[name])
            np.add.at(grad[name], at, value)
            grad[name][~self.known[name]] = 0
        return grad

    def train(self, texts: list[str | None], labels: np.ndarray, share: float | None = None,
              steps: int = TRAINING_STEPS, seed: int = 1) -> None:
        """Fit the network with Adam on equally many windows of both labels, then the final curve.

        ``share`` is the part of toxic texts among those to score, by default that in ``labels``.
        """
        labels = np.asarray(labels, np.float32)
        if not 0 < labels.sum() < len(labels):
            self.slope = 0.0
            self.shift = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
            return
        share = float(labels.mean()) if share is None else share
        words, rng = Words(texts), np.random.default_rng(seed)
        self._forget_rare(words)
        of_window = np.repeat(labels, np.diff(words.first))
        sides = [np.flatnonzero(of_window == v) for v in (0, 1)]
        mean, square = ({n: np.zeros_like(v) for n, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            at = np.concatenate([rng.choice(side, BATCH_WINDOWS // 2) for side in sides])
            grad = self.gradients(words, words.windows[at], words.filled[at], of_window[at])
            rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
            for n, g in grad.items():
                mean[n] += 0.1 * (g - mean[n])
                square[n] += 0.01 * (g * g - square[n])
                self.p[n] -= (rate * (mean[n] / (1 - 0.9**step)) / (np.sqrt(square[n] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        highest = np.maximum.reduceat(self.window_logits(words), words.first[:-1]).astype(np.float64)
        self._fit_curve(highest, labels)
        # Training texts were drawn by label; the curve is for texts with the share given.
        self.shift += float(np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean())))

    def _forget_rare(self, words: Words, least_texts: int = 4) -> None:
        """Silence slots of fewer texts: they would only let the network learn single texts by heart."""
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        pairs = np.unique(np.repeat(text, WINDOW) * len(words) + words.windows.ravel())
        texts_of = np.bincount(pairs % len(words), minlength=len(words))
        owner = np.repeat(np.arange(len(words)), np.diff(words.char_offsets))
        for name, slots, weight in (("word", words.word_slots, texts_of), ("char", words.char_slots, texts_of[owner])):
            self.known[name] = np.bincount(slots, weight, len(self.p[name])) >= least_texts
            self.p[name][~self.known[name]] = 0

    def _fit_curve(self, logits: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> None:
        """Logistic regression of the label on a text's highest window score, by Newton steps."""
        design, weights = np.stack([logits, np.ones_like(logits)], axis=1), np.zeros(2)
        for _ in range(25):
            p = _sigmoid(design @ weights)
            hessian = design.T @ (design * (p * (1 - p))[:, None]) + ridge * np.eye(2)
            weights -= np.linalg.solve(hessian, design.T @ (p - labels) + ridge * weights)
        self.slope, self.shift = weights.tolist()


def labelled_texts(docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS) -> tuple[DataFrame, float]:
    """About ``most_texts`` texts per label, drawn by a hash of the id, and the share of toxic ones among all labels.

    The ids are drawn before the texts are read, so only drawn texts leave the scan.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.expr("int(max(toxic) > 0)").alias("toxic"))
    counts = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") > 0, most_texts / max(counts.get(1, 0), 1)).otherwise(most_texts / max(counts.get(0, 0), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(10**6)) < share * 10**6)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), counts.get(1, 0) / max(sum(counts.values()), 1)


def train_network(labelled: DataFrame, share: float) -> Network:
    """A network trained on all of the ``labelled`` texts (text, toxic), for texts of which a ``share`` is toxic."""
    rows = labelled.select("text", "toxic", F.xxhash64("text").alias("place")).collect()  # a bounded number
    rows.sort(key=lambda r: (r.toxic, r.place, r.text or ""))
    network = Network()
    network.train([r.text for r in rows], np.array([r.toxic for r in rows]), share)
    return network


def score_texts(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``score``, the chance that the text is toxic; a column of that name is replaced."""
    docs, shared = docs.drop("score"), docs.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = [shared.value.scores(texts[lo:hi]) for lo, hi in slices(texts, 2 << 20)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Scores of all documents; those with crc32(id) divisible by ``folds`` are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    docs = docs.select("doc_id", "text")
    scored = score_texts(docs, train_network(*labelled_texts(docs, labels.where(~held_out))))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))
