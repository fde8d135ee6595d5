"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, though a few passages decide.  Every passage
is encoded as a vector; gated attention learns from the document labels which
passages matter; the attention-weighted sum of the passages is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.storage import written

#: Words in a passage; a text's last passage may be shorter.
PASSAGE_WORDS = 80
_KINDS = np.full(256, 5, np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\v\f", b".,;:'\"-()")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 6
_KINDS[list(b"!?")] = 7
_KINDS[list(b"#$%&*|<>{}[]\\^~=+_@/")] = 8
_STYLE = 18
#: Slots that words and pairs of neighbouring words are hashed into.
HASHED = 128
FEATURES = _STYLE + HASHED
#: Widens the spread by which hashed slots are scaled, so that rare words of a few documents weigh little.
_WORDING_SPREAD = 8


class _WordHashes(dict):
    """CRC-32 of each lower-cased word, remembered for the words seen most recently."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = zlib.crc32(word.lower())
        return found


_HASHES = _WordHashes()


def _wording(words: list[bytes], passages: int) -> np.ndarray:
    """Signed counts of hashed words and word pairs, each passage scaled to length 1."""
    single = np.fromiter((_HASHES[w] for w in words), np.uint64, len(words))
    passage = np.arange(len(words)) // PASSAGE_WORDS
    inside = passage[1:] == passage[:-1]
    pairs = ((single[:-1] * np.uint64(0x9E3779B1) + single[1:]) * np.uint64(0x85EBCA77) >> np.uint64(16))[inside]
    hashes = np.concatenate([single, pairs])
    slots = np.concatenate([passage, passage[1:][inside]]) * HASHED + (hashes % np.uint64(HASHED)).astype(np.int64)
    signs = 1.0 - 2.0 * (hashes >> np.uint64(20) & np.uint64(1)).astype(float)
    counts = np.bincount(slots, signs, passages * HASHED).reshape(passages, HASHED)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def encode(text: str | None) -> np.ndarray:
    """One row of features for every passage of the whole text; an empty text is one empty passage.

    Features are the passage's wording (hashed words and word pairs), its shares
    of kinds of characters, and the variety, repetition, length and letter case
    of its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES))
    rows[:, _STYLE:] = _wording(words, len(rows))
    seen: set[bytes] = set()
    for row, at in enumerate(range(0, len(words), PASSAGE_WORDS)):
        part = words[at : at + PASSAGE_WORDS]
        data = np.frombuffer(b" ".join(part), np.uint8)
        kinds = np.bincount(_KINDS[data], minlength=9) / len(data)
        different = set(part)
        key = b" ".join(part[:8])
        mean = (len(data) + 1) / len(part) - 1
        rows[row, :9] = kinds
        rows[row, 9:_STYLE] = (
            len(different) / len(part),
            sum(a == b for a, b in zip(part, part[1:], strict=False)) / len(part),
            min(mean, 30) / 10,
            sum(w.isupper() for w in part) / len(part),
            len(part) / PASSAGE_WORDS,
            key in seen,
            sum(len(w) == 1 for w in part) / len(part),
            sum(len(w) <= 3 for w in part) / len(part),
            1.0,
        )
        seen.add(key)
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """Gated attention over passages and a linear score of their weighted sum."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        w = self.weights
        h = np.tanh(x @ w["encode"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        logits = (value * gate) @ w["attend"]
        sizes = np.diff(np.append(starts, len(x)))
        raised = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        attention = raised / np.repeat(np.add.reduceat(raised, starts), sizes)
        pooled = np.add.reduceat(h * attention[:, None], starts)
        return h, value, gate, attention, sizes, pooled, _sigmoid(pooled @ w["score"] + w["bias"][0])

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self._forward((np.concatenate(bags) - self.mean) / self.spread, starts)[-1]

    @classmethod
    def fit(cls, bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, attention: int = 12, epochs: int = 40, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Minimise the cross-entropy of the documents' labels with Adam.

        Without rows the scores are 0.5; with labels of one kind they tend to it.
        """
        draw = np.random.default_rng(seed)
        every = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
        shapes = {"encode": (FEATURES, hidden), "value": (hidden, attention), "gate": (hidden, attention), "attend": (attention,), "score": (hidden,), "bias": (1,)}
        weights = {k: draw.normal(0, shape[0] ** -0.5, shape) * (k != "bias") for k, shape in shapes.items()}
        spread = every.std(axis=0) + 1e-3
        spread[_STYLE:] *= _WORDING_SPREAD
        model = cls(every.mean(axis=0), spread, weights)
        if not bags:
            weights["score"][:] = 0
            return model
        scaled = [(b - model.mean) / model.spread for b in bags]
        first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            for part in np.array_split(draw.permutation(len(bags)), max(1, len(bags) // 64)):
                step += 1
                slope = model._slope([scaled[i] for i in part], labels[part])
                for k, g in slope.items():
                    g = g + decay * weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    size = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    weights[k] -= size * first[k] / (np.sqrt(second[k]) + 1e-8)
        return model

    def _slope(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts = np.cumsum([0, *map(len, bags[:-1])])
        x = np.concatenate(bags)
        h, value, gate, attention, sizes, pooled, score = self._forward(x, starts)
        error = (score - labels) / len(labels)
        to_pooled = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        to_attention = (to_pooled * h).sum(axis=1)
        to_logits = attention * (to_attention - np.repeat(np.add.reduceat(attention * to_attention, starts), sizes))
        to_value = to_logits[:, None] * w["attend"] * gate * (1 - value**2)
        to_gate = to_logits[:, None] * w["attend"] * value * gate * (1 - gate)
        to_h = (to_pooled * attention[:, None] + to_value @ w["value"].T + to_gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": x.T @ to_h,
            "value": h.T @ to_value,
            "gate": h.T @ to_gate,
            "attend": (value * gate).T @ to_logits,
            "score": pooled.T @ error,
            "bias": np.array([error.sum()]),
        }


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most_docs: int = 4000, most_passages: int = 256
) -> AttentionModel:
    """Fit the model on about ``most_docs`` labelled documents, picked by a hash of their id.

    Labels that are null, or whose id is null or unknown, are left out.
    Passages are encoded where the texts lie and only their features are
    gathered.  A sampled document of more than ``most_passages`` passages is
    averaged into that many groups of neighbouring ones, so the sample is
    bounded; scoring always reads every passage by itself.
    """
    usable = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, most_docs / max(usable.count(), 1))
    draw = F.xxhash64(id_col)
    picked = usable.where(F.pmod(draw, F.lit(1 << 20)) < share * (1 << 20))
    picked = written(picked.select(F.col(id_col).alias("id"), draw.alias("draw"), F.col(label_col).cast("double").alias("label")), "labelled-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(picked, "id").select("draw", "text", "label")

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bags = [_condensed(encode(t), most_passages).astype(np.float32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"draw": batch["draw"], "label": batch["label"], "bag": bags})

    rows = sample.mapInPandas(run, "draw long, label double, bag binary").toPandas().sort_values(["draw", "bag"])
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES).astype(float) for b in rows["bag"]]
    return AttentionModel.fit(bags, rows["label"].to_numpy(float))


def _condensed(bag: np.ndarray, most: int) -> np.ndarray:
    return bag if len(bag) <= most else np.array([part.mean(axis=0) for part in np.array_split(bag, most)])


def score(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1 (higher: likelier good); null and empty texts are one empty passage.

    Returns one row per input row: ``id_col`` and ``score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = shared.value.score([encode(t.as_py()) for t in part.column(1)])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
