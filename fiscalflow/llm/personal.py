"""Personal data in texts: exact patterns, and a conditional random field beside them.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers as they are usually written. A linear-chain conditional random field
learns other spellings, such as phone numbers without a plus sign, from a small
labelled table. It sees the shape of each word and of its neighbours, and adds
spans only where the patterns found nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fiscalflow.llm.texts import map_docs, texts_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# The field reads so many words on either side of one that could be personal data.
REACH = 6
# Long stretches of such words are tagged in parts, with as many words around each to go by.
PART = 200
_EVIDENCE = re.compile(r"[0-9]+|[\[(]at[\])]")
_WORD = re.compile(r"\S+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans by pattern, by start and then by kind. Offsets count characters."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m.groups())]
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0]) if len(match[0]) < 40 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *match.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def shape(word: str) -> str:
    """Runs of letters as ``a`` or ``A``, digits with their number, other characters as they are."""
    if word.isalpha():
        return "a" if word.islower() else "A"
    word = word.rstrip(".,;:!?")[:40]
    word = re.sub(r"[^\W\d_]+", lambda run: "at" if run[0] == "at" else "a" if run[0].islower() else "A", word)
    return re.sub(r"[0-9]+", lambda run: f"<{len(run[0])}>", word)


def features(words: list[str]) -> list[list[str]]:
    """What the field sees at each word: its shape, its neighbours' shapes and a cue before it."""
    shapes = ["^", *map(shape, words), "$"]
    return [
        ["0" + own, "-" + before, "+" + after, "-" + before + own, "+" + own + after, "=" + word.lower().strip(".,:")[:12]]
        for before, own, after, word in zip(shapes, shapes[1:], shapes[2:], ["", *words], strict=False)
    ]


@dataclass
class Field:
    """Weights of a linear chain: per feature and tag, and per pair of adjacent tags."""

    tags: list[str]
    index: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, sentences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores by position, sentence and tag; sentences are padded with the tag outside."""
        lengths = np.array([len(words) for words in sentences])
        scores = np.zeros((lengths.max(), len(sentences), len(self.tags)))
        for k, words in enumerate(sentences):
            for t, names in enumerate(features(words)):
                scores[t, k] = self.emit[[self.index[name] for name in names if name in self.index]].sum(0)
        scores[np.arange(lengths.max())[:, None] >= lengths, 1:] = -1e9
        return scores, lengths

    def decode(self, sentences: list[list[str]]) -> list[list[str]]:
        """Best tags of each sentence, by Viterbi over all sentences at once."""
        scores, lengths = self.scores(sentences)
        best, back = scores[0], []
        for step in scores[1:]:
            ways = best[:, :, None] + self.move
            back.append(ways.argmax(1))
            best = ways.max(1) + step
        path = [best.argmax(1)]
        for pointers in reversed(back):
            path.append(pointers[np.arange(len(sentences)), path[-1]])
        tags = np.stack(path[::-1], axis=1)
        return [[self.tags[k] for k in row[:length]] for row, length in zip(tags, lengths, strict=True)]


def tagged(text: str, spans: list[Span]) -> tuple[list[str], list[str]]:
    """Words of a text and their tags: ``O``, or ``B-``/``I-`` and the kind of the span."""
    words, tags, last = [], [], None
    for match in _WORD.finditer(text):
        span = next((s for s in spans if s[1] < match.end() and match.start() < s[2]), None)
        words.append(match[0])
        tags.append("O" if span is None else ("I-" if span == last else "B-") + span[0])
        last = span
    return words, tags


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis, keepdims=True))).squeeze(axis)


def train(labelled: list[tuple[str, list[Span]]], steps: int = 150, penalty: float = 1e-3) -> Field:
    """Fit the field to labelled texts by gradient steps on their log-likelihood."""
    pairs = [pair for text, spans in labelled if (pair := tagged(text, spans))[0]]
    tags = ["O", *sorted({tag for _, own in pairs for tag in own} - {"O"})]
    sentences = [words for words, _ in pairs]
    seen = [features(words) for words in sentences]
    index = {name: k for k, name in enumerate(sorted({name for own in seen for names in own for name in names}))}
    field = Field(tags, index, np.zeros((len(index), len(tags))), np.zeros((len(tags), len(tags))))
    if not pairs:
        return field
    longest, rows = max(map(len, sentences)), np.arange(len(pairs))
    there = np.arange(longest)[:, None] < [len(words) for words in sentences]
    gold = np.zeros((longest, len(pairs)), int)
    for k, (_, own) in enumerate(pairs):
        gold[: len(own), k] = [tags.index(tag) for tag in own]
    used = [(t, k, index[name]) for k, own in enumerate(seen) for t, names in enumerate(own) for name in names]
    at, sentence, feature = np.array(used).T
    squares = [np.full_like(field.emit, 1e-8), np.full_like(field.move, 1e-8)]
    for _ in range(steps):
        scores = np.zeros((longest, len(pairs), len(tags)))
        np.add.at(scores, (at, sentence), field.emit[feature])
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, longest):
            step = _log_sum(ahead[-1][:, :, None] + field.move, 1) + scores[t]
            ahead.append(np.where(there[t][:, None], step, ahead[-1]))
        for t in range(longest - 1, 0, -1):
            step = _log_sum(field.move + (scores[t] + behind[-1])[:, None, :], 2)
            behind.append(np.where(there[t][:, None], step, behind[-1]))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        slope_emit, slope_move = -penalty * field.emit, -penalty * field.move
        for t in range(longest):
            slope = -np.exp(ahead[t] + behind[t] - total[:, None])
            slope[rows, gold[t]] += 1
            here = at == t
            np.add.at(slope_emit, feature[here], slope[sentence[here]])
            if t:
                both = np.exp(ahead[t - 1][:, :, None] + field.move + (scores[t] + behind[t])[:, None] - total[:, None, None])
                slope_move = slope_move - both[there[t]].sum(0)
                np.add.at(slope_move, (gold[t - 1][there[t]], gold[t][there[t]]), 1)
        for weights, slope, square in zip((field.emit, field.move), (slope_emit, slope_move), squares, strict=True):
            square += slope**2
            weights += 0.5 * slope / np.sqrt(square)
    return field


def _windows(text: str) -> Iterator[list[re.Match]]:
    """Words around each word that could belong to personal data, nearby ones together."""
    for line in re.finditer(r"[^\n]+", text) if _EVIDENCE.search(text) else ():
        if not (hits := [hit.start() for hit in _EVIDENCE.finditer(text, *line.span())]):
            continue
        words = list(_WORD.finditer(text, *line.span()))
        starts = np.array([word.start() for word in words])
        near = np.unique(np.searchsorted(starts, hits, "right") - 1)
        for group in np.split(near, np.flatnonzero(np.diff(near) > 2 * REACH) + 1):
            yield words[max(0, group[0] - REACH) : group[-1] + REACH + 1]


def learned_spans(texts: list[str], field: Field) -> list[list[Span]]:
    """Spans that the field finds in each text, without punctuation around them."""
    windows = [(k, words) for k, text in enumerate(texts) for words in _windows(text)]
    parts = [(w, at) for w, (_, words) in enumerate(windows) for at in range(0, len(words), PART)]
    # Parts of similar length go together, because the field pads them to the longest.
    parts.sort(key=lambda part: len(windows[part[0]][1]) - part[1])
    tagged_parts: dict[tuple[int, int], list[str]] = {}
    for first in range(0, len(parts), 2000):
        some = parts[first : first + 2000]
        asked = [windows[w][1][max(0, at - REACH) : at + PART + REACH] for w, at in some]
        for (w, at), tags in zip(some, field.decode([[word[0] for word in words] for words in asked]), strict=True):
            tagged_parts[w, at] = tags[min(at, REACH) :][:PART]
    found: list[list[Span]] = [[] for _ in texts]
    for w, (k, words) in enumerate(windows):
        tags = [tag for at in range(0, len(words), PART) for tag in tagged_parts[w, at]]
        spans: list[list] = []
        for word, tag in zip(words, tags, strict=True):
            if tag[0] == "B" or tag[0] == "I" and not (spans and spans[-1][3]):
                spans.append([tag[2:], word.start(), word.end(), True])
            elif tag[0] == "I":
                spans[-1][2] = word.end()
            elif spans:
                spans[-1][3] = False
        for kind, start, end, _ in spans:
            own = texts[k][start:end]
            end -= len(own) - len(own.rstrip(".,;:!?#$%&*|\"'"))
            # A spelling is only taken for what it could hold: an at sign, or enough digits.
            if "at" in own if kind == "email" else sum(map(str.isdigit, own)) >= (7 if kind == "phone" else 4):
                found[k].append((kind, start, end))
    return found


def all_spans(texts: list[str], field: Field) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans by pattern, and those with what the field adds."""
    for text, learned in zip(texts, learned_spans(texts, field), strict=True):
        base = pattern_spans(text)
        # Of the pattern's spans that start before the end of a learned one, the farthest end tells whether they meet.
        starts, ends = [span[1] for span in base], list(accumulate((span[2] for span in base), max, initial=0))
        more = [span for span in learned if ends[bisect_left(starts, span[2])] <= span[1]]
        yield base, sorted({*base, *more}, key=lambda span: (span[1], KINDS.index(span[0]))) if more else base


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Every row's ``doc_id``, its spans by pattern (``base``) and all its ``spans``.

    Both are text such as ``email:10:31,phone:40:57``, by start, with the end exclusive
    and offsets in characters; empty where nothing is found or the text is null.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(written(base), written(spans)) for base, spans in all_spans(texts_of(batch), field)]
            base, spans = zip(*found, strict=True)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "base": pa.array(base, pa.string()), "spans": pa.array(spans, pa.string()),
            })

    return map_docs(docs, work, "doc_id long, base string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """Put ``[KIND]`` in the place of each span; of overlapping ones the first stands for all."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_documents(docs: DataFrame, field: Field, carry: Iterable[str] = ()) -> DataFrame:
    """Every row's ``doc_id``, ``text`` with personal data replaced, and the columns to ``carry``.

    Null texts stay null.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("text").to_pylist()
            found = all_spans([text or "" for text in whole], field)
            texts = [text and redact(text, spans) for text, (_, spans) in zip(whole, found, strict=True)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return map_docs(docs, work, "doc_id long, text string", carry=carry)
