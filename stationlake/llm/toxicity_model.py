"""A small recurrent text classifier in numpy.

Words enter as two vectors, one for the whole word and one summed over its
character n-grams, so that unseen forms of a known stem are recognised. A
gated recurrent network reads a window of words in both directions, attention
weighs its states, and a logistic unit scores their weighted mean.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

from stationlake.llm.decontamination import word_list

WINDOW, STEP = 32, 24  # words; neighbouring windows share eight
HIDDEN, WIDTH = 8, 8
SLOTS = 1 << 15  # rows of each embedding table
GRAMS = (3, 4, 5)
REMEMBERED = 200_000  # words whose gate inputs a worker keeps
AT_ONCE = 4_096  # windows


def windows(n_words: int) -> list[tuple[int, int]]:
    """Overlapping stretches that cover all words; the last one ends with the text."""
    if n_words <= WINDOW:
        return [(0, n_words)] if n_words else []
    starts = [*range(0, n_words - WINDOW, STEP), n_words - WINDOW]
    return [(start, start + WINDOW) for start in starts]


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of the words, and of their character n-grams with the word each belongs to."""
    marked = [b"<%b>" % word for word in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    text = np.frombuffer(b"".join(marked) + bytes(max(GRAMS)), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(marked)), lengths)
    end = np.repeat(np.cumsum(lengths), lengths)
    at = np.arange(len(owner))
    rows, owners = [], []
    for n in GRAMS:
        mixed = np.full(len(at), n, np.uint64)
        for k in range(n):
            mixed = (mixed ^ text[at + k]) * np.uint64(0x100000001B3)
            mixed ^= mixed >> np.uint64(29)
        inside = at + n <= end
        rows.append((mixed[inside] % np.uint64(SLOTS)).astype(np.int64))
        owners.append(owner[inside])
    # A whole word is the product of its characters and their places.
    place = at - np.repeat(np.cumsum(lengths) - lengths, lengths)
    spread = (text[at] + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(31)
    whole = np.add.reduceat(spread * np.uint64(0xBF58476D1CE4E5B9), np.cumsum(lengths) - lengths)
    return ((whole >> np.uint64(20)) % np.uint64(SLOTS)).astype(np.int64), np.concatenate(rows), np.concatenate(owners)


def _sum_by(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` by row number."""
    out = np.zeros((n, values.shape[1]), np.float32)
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(rows) else np.empty(0, np.int64)
    if len(first):
        out[ordered[first]] = np.add.reduceat(values[order], first, axis=0)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Classifier:
    weights: dict[str, np.ndarray]
    prior: float = 0.0  # score of a text without words
    rows: dict[bytes, int] = field(default_factory=dict, repr=False)
    inputs: np.ndarray | None = field(default=None, repr=False)

    @classmethod
    def fresh(cls, seed: int = 7) -> Classifier:
        rng = np.random.default_rng(seed)

        def draw(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        both = {
            f"{name}_{way}": draw(scale, *shape)
            for way in ("right", "left")
            for name, scale, shape in (("in", 0.3, (2 * WIDTH, 3 * HIDDEN)), ("again", 0.3, (HIDDEN, 3 * HIDDEN)), ("bias", 0, (3 * HIDDEN,)))
        }
        return cls(both | {
            "words": draw(0.1, SLOTS, WIDTH), "grams": draw(0.1, SLOTS, WIDTH),
            "look": draw(0.3, 2 * HIDDEN), "out": draw(0.3, 2 * HIDDEN), "out_bias": np.zeros(1, np.float32),
        })

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "prior": self.prior, "rows": {}, "inputs": None}

    # Scoring

    def word_vectors(self, words: list[bytes]) -> np.ndarray:
        whole, grams, owner = _grams(words)
        chars = _sum_by(owner, self.weights["grams"][grams], len(words))
        return np.hstack([self.weights["words"][whole], chars])

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """Row of each word in ``inputs``, the gate inputs of words seen so far."""
        new = [w for w in dict.fromkeys(words) if w not in self.rows]
        if new:
            vectors = self.word_vectors(new)
            gates = np.hstack([vectors @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"] for way in ("right", "left")])
            known = len(self.rows)
            room = 0 if self.inputs is None else len(self.inputs)
            if known + len(new) > room:
                # Rows take up memory once they are written, so there is room for all from the start.
                grown = np.empty((max(2 * room, known + len(new), REMEMBERED * 5 // 4), gates.shape[1]), np.float32)
                if known:
                    grown[:known] = self.inputs[:known]
                self.inputs = grown
            self.inputs[known:known + len(new)] = gates
            self.rows.update(zip(new, range(known, known + len(new))))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def forget(self) -> None:
        self.rows, self.inputs = {}, None

    def best_windows(self, texts: Iterable[list[bytes]], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each of ``n`` texts the highest logit of a window, with its first word and length."""
        best, first, length = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
        spans: list[tuple[int, int, int, int]] = []  # text, first word there and in all numbers, length
        numbers, at = [], 0

        def flush() -> None:
            if spans:
                owner, start, place, size = np.array(spans).T
                logits = self.window_logits(np.concatenate([*numbers, np.zeros(WINDOW, np.int64)]), place, size)
                order = np.argsort(logits, kind="stable")  # the highest is written last
                best[owner[order]], first[owner[order]], length[owner[order]] = logits[order], start[order], size[order]

        for i, words in enumerate(texts):
            numbers.append(self._numbers(words))
            spans += [(i, a, at + a, b - a) for a, b in windows(len(words))]
            at += len(words)
            if len(spans) >= AT_ONCE or len(self.rows) > REMEMBERED:
                flush()
                spans, numbers, at = [], [], 0
                if len(self.rows) > REMEMBERED:
                    self.forget()
        flush()
        return best, first, length

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The highest score of any window of each text."""
        best = self.best_windows(map(word_list, texts), len(texts))[0]
        return np.where(np.isinf(best), self.prior, _sigmoid(best))

    def window_logits(self, numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        logits = np.empty(len(starts))
        order = np.argsort(-lengths, kind="stable")
        for some in np.array_split(order, len(order) // AT_ONCE + 1):
            if len(some):
                words = numbers[starts[some][:, None] + np.arange(lengths[some[0]])]
                logits[some] = self._forward(self.inputs, words, lengths[some])["logits"]
        return logits

    def _forward(self, inputs: np.ndarray, words: np.ndarray, lengths: np.ndarray, keep: bool = False) -> dict:
        """Windows ordered from long to short, so that each step works on the first few rows."""
        n, steps = words.shape
        states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
        going = np.searchsorted(-lengths, -np.arange(steps), "left")  # windows longer than each step
        trace: dict[str, list] = {"right": [], "left": []}
        for way, part in (("right", 0), ("left", 1)):
            again, state = self.weights[f"again_{way}"], np.zeros((n, HIDDEN), np.float32)
            gates_in = inputs[:, part * 3 * HIDDEN:(part + 1) * 3 * HIDDEN]
            for step in range(steps) if way == "right" else range(steps - 1, -1, -1):
                k = going[step]
                old = state[:k]
                own, back = gates_in[words[:k, step]], old @ again
                gates = _sigmoid(own[:, :2 * HIDDEN] + back[:, :2 * HIDDEN])
                hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(own[:, 2 * HIDDEN:] + reset * back[:, 2 * HIDDEN:])
                if keep:
                    trace[way].append((step, k, old.copy(), hold, reset, new, back[:, 2 * HIDDEN:]))
                state[:k] = new + hold * (old - new)
                states[step, :k, part * HIDDEN:(part + 1) * HIDDEN] = state[:k]
        looks = states @ self.weights["look"]
        looks[np.arange(steps)[:, None] >= lengths[None, :]] = -np.inf
        looks = np.exp(looks - looks.max(axis=0))
        looks /= looks.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", looks, states)
        logits = pooled @ self.weights["out"] + self.weights["out_bias"][0]
        return {"logits": logits, "pooled": pooled, "looks": looks, "states": states, "trace": trace}

    # Training

    def gradients(self, texts: list[list[bytes]], labels: np.ndarray) -> tuple[float, dict]:
        """Mean log loss over windows of words, ordered from long to short, and its gradients."""
        w = self.weights
        vocabulary = {word: i for i, word in enumerate(dict.fromkeys(x for t in texts for x in t))}
        whole, grams, owner = _grams(list(vocabulary))
        vectors = np.hstack([w["words"][whole], _sum_by(owner, w["grams"][grams], len(vocabulary))])
        inputs = np.hstack([vectors @ w[f"in_{way}"] + w[f"bias_{way}"] for way in ("right", "left")])
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        words = np.zeros((len(texts), lengths[0]), np.int64)
        for row, text in zip(words, texts):
            row[:len(text)] = [vocabulary[x] for x in text]
        run = self._forward(inputs, words, lengths, keep=True)
        chance = _sigmoid(run["logits"])
        loss = -np.mean(np.log(np.where(labels == 1, chance, 1 - chance) + 1e-7))
        d_logit = ((chance - labels) / len(texts)).astype(np.float32)
        grads = {"out": run["pooled"].T @ d_logit, "out_bias": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * w["out"]
        looks, states = run["looks"], run["states"]
        d_looks = np.einsum("nh,tnh->tn", d_pooled, states)
        d_looks = looks * (d_looks - (looks * d_looks).sum(axis=0))
        grads["look"] = np.einsum("tn,tnh->h", d_looks, states)
        d_states = looks[:, :, None] * d_pooled + d_looks[:, :, None] * w["look"]
        d_inputs = np.zeros((len(texts), words.shape[1], 6 * HIDDEN), np.float32)
        for part, way in enumerate(("right", "left")):
            again, d_again = w[f"again_{way}"], np.zeros_like(w[f"again_{way}"])
            d_state = np.zeros((len(texts), HIDDEN), np.float32)
            for step, k, old, hold, reset, new, back in reversed(run["trace"][way]):
                d = d_state[:k] + d_states[step, :k, part * HIDDEN:(part + 1) * HIDDEN]
                d_new = d * (1 - hold) * (1 - new * new)
                d_hold = d * (old - new) * hold * (1 - hold)
                d_reset = d_new * back * reset * (1 - reset)
                d_back = np.hstack([d_hold, d_reset, d_new * reset])
                d_inputs[:k, step, part * 3 * HIDDEN:(part + 1) * 3 * HIDDEN] = np.hstack([d_hold, d_reset, d_new])
                d_again += old.T @ d_back
                d_state[:k] = d * hold + d_back @ again.T
            grads[f"again_{way}"] = d_again
        by_word = _sum_by(words.ravel(), d_inputs.reshape(-1, 6 * HIDDEN), len(vocabulary))
        d_vectors = np.zeros_like(vectors)
        for part, way in enumerate(("right", "left")):
            own = by_word[:, part * 3 * HIDDEN:(part + 1) * 3 * HIDDEN]
            grads[f"in_{way}"], grads[f"bias_{way}"] = vectors.T @ own, own.sum(axis=0)
            d_vectors += own @ w[f"in_{way}"].T
        grads["words"] = whole, d_vectors[:, :WIDTH]
        grads["grams"] = grams, d_vectors[owner, WIDTH:]
        return loss, grads


def train(texts: list[str | None], labels: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.05, seed: int = 7) -> Classifier:
    """Fit a classifier to labelled texts.

    A label holds for a text, not for each of its windows. Every round learns
    from the window of each text that scores highest so far: in a text of
    label 1 it is the likeliest reason, in one of label 0 the worst mistake.
    Without texts of both labels every score is the share of label 1.
    """
    model, rng = Classifier.fresh(seed), np.random.default_rng(seed)
    model.prior = float(np.mean(labels)) if len(labels) else 0.0
    if model.prior in (0.0, 1.0):
        model.weights["out"][:] = 0
        model.weights["out_bias"][:] = 20 if model.prior else -20
        return model
    found = list(map(word_list, texts))
    kept = np.array([i for i, words in enumerate(found) if words])
    squares = {name: np.full_like(value, 1e-6) for name, value in model.weights.items()}
    while steps > 0 and len(kept):
        _, first, length = model.best_windows(found, len(found))
        model.forget()
        for some in np.array_split(rng.permutation(kept), -(-len(kept) // batch))[:steps]:
            steps -= 1
            some = some[np.argsort(-length[some], kind="stable")]
            _, grads = model.gradients([found[i][first[i]:first[i] + length[i]] for i in some], labels[some])
            for name, grad in grads.items():
                rows = slice(None)
                if isinstance(grad, tuple):  # only some rows of a table
                    rows, index = np.unique(grad[0], return_inverse=True)
                    grad = _sum_by(index, grad[1], len(rows))
                squares[name][rows] += grad * grad
                model.weights[name][rows] -= rate * grad / np.sqrt(squares[name][rows])
    return model
