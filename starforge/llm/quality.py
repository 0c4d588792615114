"""Document quality by attention over passages (multiple-instance learning).

Only whole documents are labelled, while what makes one bad may stand in a few
of its passages. Every passage of every text is encoded as a vector; a gated
attention layer learns from the document labels how much each passage counts,
and the weighted sum of the passages decides the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from starforge.llm import training
from starforge.llm.training import Labelled, Weights, sigmoid
from starforge.llm.wordhash import ASCII_SPACE, Block, blocks, mix, span_hash

PASSAGE_WORDS = 128
HIDDEN, ATTENTION = 16, 8
#: rounds of fitting, and steps that each task takes in a round
ROUNDS, STEPS = 5, 60

#: byte groups: each printable ASCII sign alone, letters and digits by kind, and other bytes
_GROUP = np.zeros(256, np.int64)
for _byte in range(256):
    _sign = chr(_byte)
    _GROUP[_byte] = (0 if _byte >= 128 else 1 if "a" <= _sign <= "z" else 2 if "A" <= _sign <= "Z"
                     else 3 if _sign.isdigit() else 4 if ASCII_SPACE[_byte] else 5 + _byte % 32)
_GROUPS = 37
_VECTOR = _GROUPS + 3  # numbers that describe a passage


def encode_passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A vector for each passage, and the first passage of each text; every text has one at least.

    The vector holds the square roots of byte-group shares, the share of
    distinct words, the mean word length and the passage's length.
    """
    starts, ends = block.spans(ASCII_SPACE)
    rows = block.row_of(starts)
    words = np.bincount(rows, minlength=block.rows)
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    place = np.arange(len(rows)) - (np.cumsum(words) - words)[rows]
    of_word = first[rows] + place // PASSAGE_WORDS

    edges = block.offsets[:-1].copy()  # bytes before a text's first word belong to its first passage
    begins = np.zeros(first[-1], np.int64)
    begins[first[:-1]] = edges
    inner = np.flatnonzero((place % PASSAGE_WORDS == 0) & (place > 0))
    begins[of_word[inner]] = starts[inner]
    sizes = np.diff(np.append(begins, len(block.data)))
    of_byte = np.repeat(np.arange(first[-1]) * _GROUPS, sizes)
    shares = np.bincount(of_byte + _GROUP[block.data], minlength=first[-1] * _GROUPS).reshape(-1, _GROUPS)

    count = np.bincount(of_word, minlength=first[-1])
    keys = np.unique(mix(span_hash(block.prefix_hash(), starts, ends)) >> np.uint64(24)
                     | (of_word.astype(np.uint64) << np.uint64(40)))
    distinct = np.bincount((keys >> np.uint64(40)).astype(np.int64), minlength=first[-1])
    length = np.bincount(of_word, weights=ends - starts, minlength=first[-1])
    some = np.maximum(count, 1)
    vectors = np.column_stack([np.sqrt(shares / np.maximum(sizes, 1)[:, None]), distinct / some,
                               np.log1p(length / some), np.log1p(count)])
    return vectors.astype(np.float32), first


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the gated attention and the document score."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, vectors: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, heads = self.weights, first[:-1]
        x = np.clip((vectors - self.centre) / self.spread, -8, 8)
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(hidden @ w["view"]), sigmoid(hidden @ w["gate"])
        energy = np.exp(np.clip((view * gate) @ w["attend"], -30, 30))
        of_text = np.repeat(np.arange(len(heads)), np.diff(first))
        attention = energy / np.add.reduceat(energy, heads)[of_text]
        document = np.add.reduceat(attention[:, None] * hidden, heads)
        return dict(x=x, hidden=hidden, view=view, gate=gate, attention=attention, of_text=of_text,
                    document=document, logit=document @ w["score"] + w["score_bias"][0])


def _passages(labelled: Labelled) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """The passage vectors of all texts, the first passage of each, and the labels; None without texts."""
    parts = [(*encode_passages(block), labels) for block, labels in labelled]
    if not parts:
        return None
    counts = np.concatenate([np.diff(first) for _, first, _ in parts])
    return (np.concatenate([v for v, _, _ in parts]), np.concatenate([[0], np.cumsum(counts)]),
            np.concatenate([labels for _, _, labels in parts]))


def _moments(labelled: Labelled) -> np.ndarray:
    """Sums of the passage vectors and of their squares, and the number of passages."""
    sums = np.zeros(2 * _VECTOR + 1)
    for block, _ in labelled:
        vectors = encode_passages(block)[0].astype(np.float64)
        sums += np.concatenate([vectors.sum(0), (vectors ** 2).sum(0), [len(vectors)]])
    return sums


def _first_weights() -> Weights:
    random = np.random.default_rng(3)
    draw = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
    return {"encode": draw(_VECTOR, HIDDEN), "encode_bias": np.zeros(HIDDEN), "view": draw(HIDDEN, ATTENTION),
            "gate": draw(HIDDEN, ATTENTION), "attend": draw(ATTENTION), "score": draw(HIDDEN), "score_bias": np.zeros(1)}


def _learn(w: Weights, labelled: Labelled, turn: int, centre: np.ndarray, spread: np.ndarray, share: float) -> int:
    """Fit all weights to document labels by Adam, on all of a task's texts at once; both labels weigh the same."""
    found = _passages(labelled)
    if found is None:
        return 0
    vectors, first, labels = found
    model, heads = AttentionModel(centre, spread, w), first[:-1]
    weight = 0.5 / len(labels) / np.where(labels == 1, share, 1 - share)
    means, squares = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        f = model.forward(vectors, first)
        error = (sigmoid(f["logit"]) - labels) * weight
        back = (error[:, None] * w["score"])[f["of_text"]]
        pull = f["attention"] * (f["hidden"] * back).sum(1)
        energy = pull - f["attention"] * np.add.reduceat(pull, heads)[f["of_text"]]
        mixed = energy[:, None] * w["attend"]
        view = mixed * f["gate"] * (1 - f["view"] ** 2)
        gate = mixed * f["view"] * f["gate"] * (1 - f["gate"])
        hidden = f["attention"][:, None] * back + view @ w["view"].T + gate @ w["gate"].T
        inner = hidden * (1 - f["hidden"] ** 2)
        slopes = {"encode": f["x"].T @ inner, "encode_bias": inner.sum(0), "view": f["hidden"].T @ view,
                  "gate": f["hidden"].T @ gate, "attend": (f["view"] * f["gate"]).T @ energy,
                  "score": f["document"].T @ error, "score_bias": np.array([error.sum()])}
        for name, slope in slopes.items():
            slope = slope + 1e-4 * w[name]
            means[name] = 0.9 * means[name] + 0.1 * slope
            squares[name] = 0.999 * squares[name] + 0.001 * slope ** 2
            w[name] = (w[name] - 0.02 * (means[name] / (1 - 0.9 ** step))
                       / (np.sqrt(squares[name] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return len(labels)


def _scores(model: AttentionModel | None, block: Block) -> np.ndarray:
    if model is None:
        return np.full(block.rows, 0.5)
    return sigmoid(model.forward(*encode_passages(block))["logit"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", **columns: str) -> AttentionModel | None:
    """Fit the model on all labelled documents; None unless both labels occur."""
    texts, sizes = training.labelled_texts(docs, labels, label, **columns)
    share = training.share_of_ones(sizes)
    if share in (0, 1):
        return None
    sums = training.total(texts, _moments, 2 * _VECTOR + 1)
    centre = sums[:_VECTOR] / sums[-1]
    spread = np.sqrt(np.maximum(sums[_VECTOR:-1] / sums[-1] - centre ** 2, 0)) + 0.05
    scale = {"centre": centre.astype(np.float32), "spread": spread.astype(np.float32)}
    weights = training.fit_in_rounds(texts, _first_weights(), partial(_learn, share=share, **scale), ROUNDS)
    return AttentionModel(**scale, weights=weights)


def score_quality(docs: DataFrame, model: AttentionModel | None, text: str = "text") -> DataFrame:
    """Replace each text by ``score``, from 0 (bad) to 1 (good).

    Only the text matters. Empty and NULL texts are scored as one empty passage;
    without a model (no labels of both kinds) every score is 0.5. Repeated rows
    get equal scores.
    """
    return training.score_texts(docs, model, _scores, text)
