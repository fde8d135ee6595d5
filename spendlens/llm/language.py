"""Language identification with language-bitmask n-gram filters.

A Bloom filter is stored bit-sliced: each of its slots holds one bit for every
language.  Combining an n-gram's slots with AND gives, in one look-up, the set
of all languages that contain it.  For each language the bits are counted over
all n-grams of a text, the share expected from false positives alone is taken
off, and the language with the most genuine hits wins.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
#: Part of its n-grams that a text's own language knows at least.
LEAST_KNOWN = 0.2
_FACTORS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)
_CHUNK = 1 << 20


def grams(text: str) -> Iterator[np.ndarray]:
    """All runs of four bytes of the lower-cased text, as 32-bit numbers, in bounded pieces."""
    data = text.lower().encode("utf-8", "surrogatepass")
    for at in range(0, max(1, len(data) - 3), _CHUNK):
        piece = data[at : at + _CHUNK + 3]
        if len(piece) >= 4:
            yield np.concatenate([np.frombuffer(piece, "<u4", (len(piece) - o) // 4, o) for o in range(min(4, len(piece) - 3))])


@dataclass
class LanguageFilter:
    """A bit-sliced Bloom filter: ``slots[i]`` has bit ``l`` set if language ``l`` uses slot ``i``.

    A slot is one byte for up to eight languages, and as many 64-bit words as
    their number needs beyond that.
    """

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, known: dict[str, np.ndarray], slot_bits: int) -> LanguageFilter:
        languages = sorted(known)
        slots = np.zeros((1 << slot_bits, max(1, -(-len(languages) // 64))), np.uint8 if len(languages) <= 8 else np.uint64)
        shift = np.uint32(32 - slot_bits)
        for bit, language in enumerate(languages):
            for factor in _FACTORS:
                slots[(known[language].astype(np.uint32) * factor) >> shift, bit // 64] |= slots.dtype.type(1 << bit % 64)
        filled = [np.count_nonzero(slots[:, b // 64] & slots.dtype.type(1 << b % 64)) / len(slots) for b in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** len(_FACTORS))

    def masks(self, found: np.ndarray) -> np.ndarray:
        """For each n-gram, the languages containing it, as bits of one row."""
        shift = np.uint32(32 - (len(self.slots) - 1).bit_length())
        out = self.slots[(found * _FACTORS[0]) >> shift]
        for factor in _FACTORS[1:]:
            out = out & self.slots[(found * factor) >> shift]
        return out

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """The language, its part of its own and the runner-up's genuine hits, and the part of all n-grams that it knows."""
        if not text or not self.languages or not any(c[0].isalpha() for c in _WORD_CHARACTER.finditer(text)):
            return UNDETERMINED, 0.0, 0.0
        hits, total = np.zeros(len(self.languages)), 0
        for found in grams(text):
            masks = self.masks(found)
            total += len(masks)
            if masks.dtype == np.uint8:
                counts = np.bincount(masks[:, 0], minlength=256)
                hits += [counts[_WITH_BIT[b]].sum() for b in range(len(hits))]
            else:
                hits += [np.count_nonzero(masks[:, b // 64] & np.uint64(1 << b % 64)) for b in range(len(hits))]
        genuine = np.maximum(0, (hits / max(total, 1) - self.false_rate) / np.maximum(1 - self.false_rate, 1e-9))
        best = int(np.argmax(genuine))
        rest = np.delete(genuine, best).max(initial=0.0)
        return self.languages[best], float(genuine[best] / (genuine[best] + rest)) if genuine[best] else 0.0, float(genuine[best])


_WITH_BIT = [np.flatnonzero(np.arange(256) >> b & 1) for b in range(8)]


def train(
    labelled: DataFrame,
    key: Column,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 1000,
    least_share: float = 0.02,
    slot_bits: int = 20,
) -> LanguageFilter:
    """Learn which n-grams each language contains.

    Learns from about ``docs_per_language`` documents of each language (all, if
    there are fewer), picked by a hash of ``key``.  A language contains the
    n-grams found in at least ``least_share`` of its documents, so their number
    is bounded by the mean length of a text over that share.  Rows with a null
    text or language are left out; without any others the filter is empty.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), (F.pmod(F.xxhash64(key), F.lit(1 << 20)) / (1 << 20)).alias("draw")
    )
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build({}, slot_bits)
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1.0, docs_per_language / n)))])
    sample = usable.where(F.col("draw") < share[F.col("lang")]).select("lang", "text")

    def tally(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for at in range(0, len(texts), 200):
                    part = texts.iloc[at : at + 200]
                    each = [np.unique(np.concatenate([np.empty(0, np.uint32), *grams(t)])) for t in part]
                    found, docs = np.unique(np.concatenate(each), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found.astype(np.int64), "docs": docs})

    counts = sample.mapInPandas(tally, "lang string, gram long, docs long").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
    floor = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(max(1.0, least_share * min(n, docs_per_language))))])
    kept = counts.where(F.col("docs") >= floor[F.col("lang")]).select("lang", "gram").toPandas()
    known = {lang: part["gram"].to_numpy(np.uint32) for lang, part in kept.groupby("lang")}
    return LanguageFilter.build(known, slot_bits)


def predictor(spark: SparkSession, learned: LanguageFilter) -> Callable[[str], Column]:
    """A function of a text column that gives ``lang_pred``, ``score`` and ``known`` as one struct."""
    shared = spark.sparkContext.broadcast(learned)

    @F.pandas_udf("lang_pred string, score double, known double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame([shared.value.identify(t) for t in part], columns=["lang_pred", "score", "known"])

    return predict


def identify(docs: DataFrame, learned: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add the predicted language of every whole text.

    New columns: ``lang_pred`` and ``score``, the best language's part of its own
    and the runner-up's genuine hits (0 to 1).  A text that is null or has no
    letter is ``und`` with score 0; letters that no language knows give the
    first language with score 0.
    """
    found = docs.withColumn("__found", predictor(docs.sparkSession, learned)(text_col))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")


def keep_identified(docs: DataFrame, least_known: float = LEAST_KNOWN) -> DataFrame:
    """Leave out documents that are not in any language that the labelled ones have.

    The best language must know at least the part ``least_known`` of a text's
    n-grams.  Learns from ``docs`` itself.  Columns are unchanged.
    """
    found = docs.withColumn("__found", predictor(docs.sparkSession, train(docs, F.col("doc_id")))("text"))
    clear = (F.col("__found.lang_pred") != UNDETERMINED) & (F.col("__found.known") >= least_known)
    return found.where(clear).drop("__found")
