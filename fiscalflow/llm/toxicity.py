"""Toxic documents, and the sentences that make them so, by multiple-instance learning.

Only documents have labels. Each sentence gets a probability from its words, and a
document is toxic unless all of its sentences are harmless (noisy-or), so training
on the documents' labels finds out which sentences are to blame.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalflow.llm.texts import drawn, map_docs, texts_of

# Training rows per label, and the fewest of them that a word or its beginning must occur in.
SAMPLE = 1500
LEAST_DOCUMENTS = 4
# Words whose weights a worker remembers.
KNOWN_WORDS = 400_000

_STOP = b"\0"
# Letters fold in ASCII case, sentences end at . ! ? and line breaks, all else in ASCII separates words.
_WORDS = bytes(0 if b in b".!?\n" else b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def parts_of(word: bytes) -> list[bytes]:
    """The word itself and how it begins, which inflected and compound words share."""
    return [word, *(word[:n] + b"-" for n in range(4, min(9, len(word))))]


def sentence_words(text: str) -> list[bytes]:
    """Words of a text in order, with a mark after each sentence."""
    return text.encode().translate(_WORDS).replace(_STOP, b" \0 ").split() + [_STOP]


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def sentences(self, texts: list[str], known: dict[bytes, float]) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every sentence, and how many sentences each text has.

        ``known`` keeps the weights of whole words between calls.
        """
        own = [sentence_words(text) for text in texts]
        words = [word for each in own for word in each]
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = sum(self.weights.get(part, 0.0) for part in parts_of(word))
        known[_STOP] = np.nan
        weights = np.fromiter(map(known.__getitem__, words), float, len(words))
        stops = np.flatnonzero(np.isnan(weights))
        sums = np.cumsum(np.nan_to_num(weights, copy=False))[stops]
        counts = np.diff(np.searchsorted(stops, np.cumsum([len(each) for each in own])), prepend=0)
        return np.diff(sums, prepend=0) + self.bias, counts


def noisy_or(odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that at least one of a document's sentences is toxic."""
    return -np.expm1(-np.add.reduceat(np.logaddexp(0, odds), np.cumsum(counts) - counts))


def fit(texts: list[str], labels: list[int], steps: int = 200, penalty: float = 2e-4) -> ToxicityModel:
    """Gradient descent on the likelihood of the documents' labels."""
    if len(set(labels)) < 2:
        return ToxicityModel({}, 5.0 if set(labels) == {1} else -20.0)
    own = [sentence_words(text) for text in texts]
    seen = Counter(part for words in own for part in {part for word in set(words) for part in parts_of(word)})
    names = {part: k for k, part in enumerate(sorted(part for part, n in seen.items() if n >= LEAST_DOCUMENTS))}
    vocabulary = {word: k for k, word in enumerate(sorted({word for words in own for word in words} - {_STOP}))}
    pairs = [(k, names[part]) for word, k in vocabulary.items() for part in parts_of(word) if part in names]
    word_of, part_of = np.array(pairs, int).reshape(-1, 2).T
    index = np.array([vocabulary.get(word, -1) for words in own for word in words])
    sentence = np.cumsum(index < 0) - (index < 0)
    index, sentence = index[index >= 0], sentence[index >= 0]
    counts = np.array([words.count(_STOP) for words in own])
    document, target = np.repeat(np.arange(len(own)), counts), np.array(labels, float)
    weights, first, second = (np.zeros(len(names) + 1) for _ in range(3))  # the bias comes last
    weights[-1] = -5
    for step in range(1, steps + 1):
        words = np.bincount(word_of, weights[part_of], len(vocabulary))
        odds = weights[-1] + np.bincount(sentence, words[index], len(document))
        toxic = np.clip(noisy_or(odds, counts), 1e-9, 1 - 1e-9)
        # Of the log-likelihood by each sentence's log-odds.
        slope = (0.5 + 0.5 * np.tanh(odds / 2)) * ((target - toxic) / toxic)[document] / len(own)
        words = np.bincount(index, slope[sentence], len(vocabulary))
        gradient = np.append(np.bincount(part_of, words[word_of], len(names)) - penalty * np.sign(weights[:-1]), slope.sum())
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        weights += 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-5)
    return ToxicityModel({part: float(weights[k]) for part, k in names.items() if abs(weights[k]) > 0.1}, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on about ``sample`` documents of each label.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``usable`` restricts the rows to
    learn from. Rows without text or label never count.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = (known if usable is None else known.where(usable)).select("doc_id", "toxic")
    shares = {row["toxic"]: min(1.0, sample / row["count"]) for row in known.groupBy("toxic").count().collect()}
    chosen = F.lit(False)
    for label, share in shares.items():
        chosen |= (F.col("toxic") == label) & drawn("doc_id", share)
    picked = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(known.where(chosen)), "doc_id").collect()
    picked = sorted((row["doc_id"], row["text"], row["toxic"]) for row in picked)
    return fit([text for _, text, _ in picked], [toxic for _, _, toxic in picked])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``toxic_sentences`` of every row.

    The latter are the numbers, from 0, of the sentences that are more likely toxic
    than not. Null and empty texts have one empty sentence.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            odds, counts = model.sentences(texts_of(batch), known)
            found = [np.flatnonzero(own > 0).tolist() for own in np.split(odds, np.cumsum(counts)[:-1])]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "score": pa.array(noisy_or(odds, counts)),
                "toxic_sentences": pa.array(found, pa.list_(pa.int32())),
            })

    return map_docs(docs, work, "doc_id long, score double, toxic_sentences array<int>")
