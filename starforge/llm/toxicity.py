"""Toxicity by a convolutional text classifier over hashed word embeddings.

A word's embedding is the sum of the vectors of its hashed pieces: the word
itself and its first bytes, so that new endings of a known stem are recognised.
Filters of one, two and three words slide over the whole text, the highest
answer of each filter is kept, and a linear layer turns these into a score.
The decision threshold is calibrated for each language, which is told from the
text's own function words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starforge.llm import training
from starforge.llm.training import Labelled, Weights, sigmoid
from starforge.llm.wordhash import LOWER, Block, blocks, mix, span_hash

BUCKETS, SIZE, FILTERS, WIDTHS, EPOCHS = 1 << 18, 4, 4, (1, 2, 3), 3
STEMS = (4, 5)
#: texts without evidence that a piece's first log odds are weighed against
PRIOR = 10
#: texts of a language that a threshold of its own needs, of each label
LEAST_CALIBRATION = 10
#: a threshold lies between -REACH and REACH, on one of so many steps
REACH, STEPS = 20, 4_000

#: common function words by which a text's language is told
FUNCTION_WORDS = {
    "en": "the of and to in is that was for with are this",
    "de": "der die und das den von ist mit für nicht ein zu",
    "fr": "le les des et est une dans du pour qui que un",
    "es": "el los las y en del por con una para se es",
}

_OUTSIDE = np.ones(256, bool)  # ASCII signs between words
for _byte in range(256):
    _OUTSIDE[_byte] = _byte < 128 and not chr(_byte).isalnum()


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word's pieces, its text, and its full hash."""
    low = Block(block.first, LOWER[block.data], block.offsets)
    starts, ends = low.spans(_OUTSIDE)
    prefix = low.prefix_hash()
    whole = mix(span_hash(prefix, starts, ends))
    pieces = [whole] + [mix(span_hash(prefix, starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in STEMS]
    buckets = np.column_stack([(p >> np.uint64(40)) & np.uint64(BUCKETS - 1) for p in pieces]).astype(np.int32)
    return buckets, low.row_of(starts), whole


def _language_hashes() -> list[np.ndarray]:
    lists = [pa.array(["\n".join(words.split())]) for words in FUNCTION_WORDS.values()]
    return [np.unique(_words(next(blocks(words)))[2]) for words in lists]


def languages(hashes: np.ndarray, rows: np.ndarray, texts: int) -> np.ndarray:
    """The language, by its place in ``FUNCTION_WORDS``, whose function words each text has most of."""
    found = []
    for words in _language_hashes():
        at = np.searchsorted(words, hashes)
        found.append(np.bincount(rows[words[np.minimum(at, len(words) - 1)] == hashes], minlength=texts))
    return np.argmax(found, axis=0)


@dataclass
class ConvolutionModel:
    """Embeddings, filters by width, output layer, and a threshold for each language."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def of(cls, weights: Weights) -> "ConvolutionModel":
        return cls(weights["embeddings"], {w: weights[f"filter {w}"] for w in WIDTHS}, weights["output"], weights["bias"],
                   np.zeros(len(FUNCTION_WORDS)))

    def maps(self, words: np.ndarray) -> list[np.ndarray]:
        """Each filter's answer at every place of an embedded sequence that ends in empty rows."""
        out = []
        for width, weights in self.filters.items():
            answer = words @ weights[0]
            for i in range(1, width):
                answer[:-i] += words[i:] @ weights[i]
            out.append(answer)
        return out

    def logits(self, buckets: np.ndarray, rows: np.ndarray, texts: int) -> np.ndarray:
        gap = max(WIDTHS) - 1  # empty rows after each text keep filters from reaching into the next
        counts = np.bincount(rows, minlength=texts)
        heads = np.cumsum(counts + gap) - counts - gap
        words = np.zeros((len(rows) + gap * texts, SIZE), np.float32)
        words[np.arange(len(rows)) + gap * rows] = self.embeddings[buckets].sum(1)
        tops = [np.maximum.reduceat(answer, heads) for answer in self.maps(words)]
        return np.maximum(np.hstack(tops), 0) @ self.output + self.bias


def _pieces(block: Block) -> list[np.ndarray]:
    """The buckets of each text's word pieces."""
    buckets, rows, _ = _words(block)
    return np.split(buckets, np.cumsum(np.bincount(rows, minlength=block.rows))[:-1])


def _texts_with_piece(labelled: Labelled) -> np.ndarray:
    """How many texts of each label have each piece."""
    counts = np.zeros((2, BUCKETS))
    for block, labels in labelled:
        for pieces, label in zip(_pieces(block), labels):
            counts[int(label), np.unique(pieces)] += 1
    return counts.ravel()


def _first_weights(counts: np.ndarray, share: float) -> Weights:
    """Start from each piece's log odds in toxic texts; refined with the filters afterwards."""
    odds = (np.log((counts[1] + PRIOR * share) / (counts[0] + PRIOR * (1 - share)))
            - np.log(share / (1 - share)))
    start = np.random.default_rng(5).normal(0, 0.01, (BUCKETS, SIZE))
    start[:, 0] += odds / 3
    random = np.random.default_rng(11)
    filters = {f"filter {w}": random.normal(0, 0.3, (w, SIZE, FILTERS)) for w in WIDTHS}
    for weights in filters.values():
        weights[:, 0] = np.abs(weights[:, 0]) + 0.3
    return {"embeddings": start, **filters, "output": np.full(FILTERS * len(WIDTHS), 0.2), "bias": np.full(1, -1.0)}


def _learn(weights: Weights, labelled: Labelled, epoch: int, share: float) -> int:
    """Stochastic gradient descent, one text at a time; max pooling keeps each step sparse."""
    model, random, seen_texts = ConvolutionModel.of(weights), np.random.default_rng(epoch), 0
    rate = 0.02 / (1 + epoch)
    for block, labels in labelled:
        buckets = _pieces(block)
        seen_texts += block.rows
        for i in random.permutation(block.rows):
            words = np.zeros((len(buckets[i]) + max(WIDTHS) - 1, SIZE), np.float32)
            words[:len(buckets[i])] = model.embeddings[buckets[i]].sum(1)
            answers = model.maps(words)
            places = [a.argmax(0) for a in answers]
            tops = np.concatenate([a[p, np.arange(FILTERS)] for a, p in zip(answers, places)])
            active = np.maximum(tops, 0)
            weight = 0.5 / (share if labels[i] else 1 - share)
            error = float(np.clip((sigmoid(active @ model.output + model.bias[0]) - labels[i]) * weight, -3, 3))
            back = (error * model.output * (tops > 0)).reshape(len(WIDTHS), FILTERS)
            model.output -= rate * error * active
            model.bias -= rate * error
            for slopes, places_of, (width, of_width) in zip(back, places, model.filters.items()):
                for k in np.flatnonzero(slopes):
                    span = slice(places_of[k], places_of[k] + width)
                    seen = words[span]
                    change = rate * slopes[k] * of_width[:len(seen), :, k]
                    of_width[:len(seen), :, k] -= rate * slopes[k] * seen
                    for pieces, step in zip(buckets[i][span], change):
                        model.embeddings[pieces] -= step
    return seen_texts


def _answers(model: ConvolutionModel, labelled: Labelled) -> np.ndarray:
    """How many texts of each language and label the model answers with each step between -REACH and REACH."""
    counts = np.zeros((len(FUNCTION_WORDS), 2, STEPS))
    for block, labels in labelled:
        buckets, rows, hashes = _words(block)
        logits = model.logits(buckets, rows, block.rows)
        steps = np.clip((logits + REACH) * STEPS / (2 * REACH), 0, STEPS - 1).astype(int)
        np.add.at(counts, (languages(hashes, rows, block.rows), labels, steps), 1)
    return counts.ravel()


def _best_threshold(counts: np.ndarray) -> float:
    """The middle of the answers at which the smallest share of either label is judged wrongly, both taken alike."""
    others, toxic = np.hstack([np.zeros((2, 1)), np.cumsum(counts, axis=1)])
    wrong = toxic * max(others[-1], 1) + (others[-1] - others) * max(toxic[-1], 1)
    return float(np.median(np.flatnonzero(wrong == wrong.min())) * 2 * REACH / STEPS - REACH)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", **columns: str) -> ConvolutionModel | None:
    """Fit on all labelled documents, a fifth of them for the thresholds; None unless both labels occur."""
    texts, sizes = training.labelled_texts(docs, labels, label, **columns)
    share = training.share_of_ones(sizes)
    if share in (0, 1):
        return None
    # too few texts for both labels on both sides: all serve for both
    learned, measured = (texts.where("not held"), texts.where("held")) if len(sizes) == 4 else (texts, texts)
    first = _first_weights(training.total(learned, _texts_with_piece, 2 * BUCKETS).reshape(2, BUCKETS), share)
    model = ConvolutionModel.of(training.fit_in_rounds(learned, first, partial(_learn, share=share), EPOCHS))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = training.total(measured, lambda labelled: _answers(shared.value, labelled), len(FUNCTION_WORDS) * 2 * STEPS)
    counts = np.rint(counts).reshape(len(FUNCTION_WORDS), 2, STEPS)
    model.thresholds[:] = _best_threshold(counts.sum(0))
    for i, own in enumerate(counts):
        if own.sum(1).min() >= LEAST_CALIBRATION:
            model.thresholds[i] = _best_threshold(own)
    return model


def _scores(model: ConvolutionModel | None, block: Block) -> np.ndarray:
    if model is None:
        return np.zeros(block.rows)
    buckets, rows, hashes = _words(block)
    return sigmoid(model.logits(buckets, rows, block.rows) - model.thresholds[languages(hashes, rows, block.rows)])


def score_toxicity(docs: DataFrame, model: ConvolutionModel | None, text: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """Replace each text by ``score``, from 0 to 1; from 0.5 on it counts as toxic in its language.

    With ``keep_text`` the score is added and the text stays.

    Only the whole text matters. Empty and NULL texts get the score of a text
    without known words; without a model (no labels of both kinds) every score
    is 0. Repeated rows get equal scores.
    """
    return training.score_texts(docs, model, _scores, text, keep_text=keep_text)
