"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word byte by byte in both directions and labels every
position with a distribution over the languages; a document pools the labels of
all its positions. Words are runs of letters, folded in ASCII case, and a run
over ``SPAN`` bytes is read in pieces. Equal words get equal labels wherever they
stand, so each task labels a word once and looks it up from then on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.texts import drawn, map_docs, texts_of

UNDETERMINED = "und"
SPAN = 24
HIDDEN = 8
# Training rows per language, and how long a worker's table of labelled words may grow.
SAMPLE = 300
KNOWN_WORDS = 300_000

# Everything in ASCII but letters separates words; bytes of other characters stay.
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    words = text.encode().translate(_LETTERS).split()
    if max(map(len, words), default=0) <= SPAN:
        return words
    return [word[at : at + SPAN] for word in words for at in range(0, len(word), SPAN)]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def label(self, words: list[bytes]) -> np.ndarray:
        """Log-probabilities of the languages, summed over the positions of each word."""
        sums = np.zeros((len(words), len(self.languages)), np.float32)
        order = np.argsort([len(word) for word in words], kind="stable")
        for at in range(0, len(words), 4096):
            rows = order[at : at + 4096]
            codes, mask = padded([words[i] for i in rows])
            scores, _ = forward(self.weights, codes, mask)
            sums[rows] = (log_softmax(scores) * mask[..., None]).sum(0)
        return sums


def padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes by position and word, and which of them are there."""
    longest = max(map(len, words))
    codes = np.frombuffer(b"".join(word.ljust(longest, b"\0") for word in words), np.uint8)
    lengths = np.array([len(word) for word in words])
    return codes.reshape(-1, longest).T, (np.arange(longest)[:, None] < lengths).astype(np.float32)


def log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(-1, keepdims=True))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(weights, side, codes, mask):
    """States of one direction, and what the way back needs. Padding keeps the state."""
    size = HIDDEN
    inputs, across, inner = (weights[side + name] for name in ("input", "gates", "inner"))
    state = np.zeros((codes.shape[1], size), np.float32)
    steps = range(len(codes)) if side == "f" else range(len(codes) - 1, -1, -1)
    states, kept = np.zeros((*codes.shape, size), np.float32), {}
    for t in steps:
        x = inputs[codes[t]]
        gates = sigmoid(x[:, : 2 * size] + state @ across)
        update, reset = gates[:, :size], gates[:, size:]
        fresh = np.tanh(x[:, 2 * size :] + (reset * state) @ inner)
        kept[t] = state, update, reset, fresh
        state = state + mask[t][:, None] * update * (fresh - state)
        states[t] = state
    return states, (steps, kept)


def forward(weights, codes, mask):
    """Scores of the languages at every position."""
    ahead, ahead_steps = _run(weights, "f", codes, mask)
    back, back_steps = _run(weights, "b", codes, mask)
    both = np.concatenate((ahead, back), axis=2)
    return both @ weights["out"] + weights["bias"], (both, ahead_steps, back_steps)


def _run_back(weights, side, codes, mask, trace, slopes, gradient):
    """Backpropagation through time for one direction."""
    size = HIDDEN
    across, inner = weights[side + "gates"], weights[side + "inner"]
    steps, kept = trace
    carried = np.zeros_like(slopes[0])
    for t in reversed(steps):
        state, update, reset, fresh = kept[t]
        total = carried + slopes[t]
        moved = total * mask[t][:, None]
        d_fresh = moved * update * (1 - fresh**2)
        d_mixed = d_fresh @ inner.T
        d_gates = np.concatenate((moved * (fresh - state) * update * (1 - update), d_mixed * state * reset * (1 - reset)), 1)
        gradient[side + "inner"] += (reset * state).T @ d_fresh
        gradient[side + "gates"] += state.T @ d_gates
        np.add.at(gradient[side + "input"], codes[t], np.concatenate((d_gates, d_fresh), 1))
        carried = total - moved * update + d_mixed * reset + d_gates @ across.T


def gradients(weights, codes, mask, labels):
    """Mean cross-entropy over the positions and its gradient."""
    scores, (both, ahead, back) = forward(weights, codes, mask)
    logs = log_softmax(scores)
    rows, total = np.arange(codes.shape[1]), mask.sum()
    loss = -(logs[:, rows, labels] * mask).sum() / total
    slopes = np.exp(logs)
    slopes[:, rows, labels] -= 1
    slopes *= mask[..., None] / total
    gradient = {name: np.zeros_like(value) for name, value in weights.items()}
    gradient["out"] += np.einsum("twh,twl->hl", both, slopes)
    gradient["bias"] += slopes.sum((0, 1))
    states = slopes @ weights["out"].T
    _run_back(weights, "f", codes, mask, ahead, states[..., :HIDDEN], gradient)
    _run_back(weights, "b", codes, mask, back, states[..., HIDDEN:], gradient)
    return loss, gradient


def fit(texts: list[str], languages: list[str], steps: int = 350, words: int = 256, seed: int = 7) -> LanguageModel:
    """Train on words drawn evenly from the languages, with Adam steps."""
    names, random = sorted(set(languages)), np.random.default_rng(seed)
    own = {name: [word for text, label in zip(texts, languages, strict=True) if label == name for word in words_of(text)]
           for name in names}
    names = [name for name in names if own[name]]
    shapes = {"input": (256, 3 * HIDDEN), "gates": (HIDDEN, 2 * HIDDEN), "inner": (HIDDEN, HIDDEN)}
    weights = {side + name: random.normal(0, 0.25, shape) for side in "fb" for name, shape in shapes.items()}
    weights |= {"out": random.normal(0, 0.25, (2 * HIDDEN, len(names))), "bias": np.zeros(len(names))}
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    first, second = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(names) > 1 else 1):
        labels = random.integers(len(names), size=words)
        chosen = [own[names[k]][random.integers(len(own[names[k]]))] for k in labels]
        _, gradient = gradients(weights, *padded(chosen), labels)
        rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for name, slope in gradient.items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.001 * (slope**2 - second[name])
            weights[name] -= rate * first[name] / (np.sqrt(second[name]) + 1e-8)
    return LanguageModel(names, weights)


def train(docs: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> LanguageModel:
    """Fit a model on about ``sample`` documents of each language of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``usable`` restricts the rows to learn from; rows without text or language never count.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = rows if usable is None else rows.where(usable)
    shares = {row["lang"]: min(1.0, sample / row["count"]) for row in rows.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, share in shares.items():
        chosen |= (F.col("lang") == lang) & drawn("doc_id", share)
    picked = sorted(map(tuple, rows.where(chosen).select("doc_id", "lang", "text").collect()), key=repr)
    return fit([text for _, _, text in picked], [lang for _, lang, _ in picked])


class _Labels:
    """Labels of the words that a worker has met, dropped all at once when there are too many."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.table = np.zeros((0, len(model.languages)), np.float32)

    def sums(self, words: list[bytes]) -> np.ndarray:
        if len(self.rows) > KNOWN_WORDS:
            self.rows, self.table = {}, self.table[:0]
        if new := list(set(words).difference(self.rows)):
            self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new)), strict=True))
            self.table = np.concatenate((self.table, self.model.label(new)))
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]


def identify(docs: DataFrame, model: LanguageModel, carry: Iterable[str] = ()) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and the columns to ``carry`` for every row.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if the model knows no language. The score is the probability that all
    positions together give to the predicted language.
    """
    languages = np.array(model.languages, object)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = _Labels(model)
        for batch in batches:
            texts = texts_of(batch)
            known = [bool(len(languages)) and any(map(str.isalpha, text)) for text in texts]
            own = [words_of(text) if there else [] for text, there in zip(texts, known, strict=True)]
            pooled = np.zeros((len(own), max(1, len(languages))))
            counts = np.array([len(words) for words in own])
            if counts.any():
                sums = labels.sums([word for words in own for word in words])
                starts = (np.cumsum(counts) - counts)[counts > 0]
                pooled[counts > 0] = np.add.reduceat(sums, starts, axis=0, dtype=np.float64)
            best = pooled.argmax(1)
            score = np.exp(log_softmax(pooled))[np.arange(len(own)), best]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array([languages[k] if there else UNDETERMINED for k, there in zip(best, known, strict=True)], pa.string()),
                "score": pa.array(np.where(known, score, 0.0)),
            })

    return map_docs(docs, work, "doc_id long, lang_pred string, score double", carry=carry)
