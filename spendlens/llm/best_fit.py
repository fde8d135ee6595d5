"""Sequence packing by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of its pieces' squared lengths).  Pieces go in from the longest down, each into
the open sequence that it leaves the least room in, among those with room for it
in all three; only where there is none a new sequence opens.

A piece's demands follow from its length alone, so pieces of one length are
interchangeable and so are sequences filled alike.  The plan is therefore made
from the number of pieces of each length, never from the pieces: its size is
bounded by the capacity, not by the corpus.  Each piece then finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.storage import written

#: Id that ends every document.
END_ID = 0
#: Words whose ids a Python worker remembers at once.
REMEMBERED_WORDS = 1_000_000
#: A space before anything but white space always starts a new token, whatever surrounds it.
_NEXT_WORD = re.compile(r" (?=\S)")
_MARKED_WORD = re.compile(r"([^\W\d_]+)([.,;:!?()\"]+)")


class _ByteNames(dict):
    """How the tokenizer writes a character's bytes, by code point."""

    def __init__(self, tokenizer):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, point: int) -> str:
        self[point] = name = "".join(piece for piece, _ in self.split(chr(point)))
        return name


class SpacedWords(dict):
    """Token ids of words that follow a space, as little-endian 32-bit bytes.

    Made for byte-level tokenizers, which split a text into words before they
    look at their vocabulary; a text's ids are those of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.names = _ByteNames(self.tokenizer)

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if word.isalpha():
            tokens = self.tokenizer.model.tokenize((" " + word).translate(self.names))
            ids = np.array([t.id for t in tokens], "<u4").tobytes()
        elif parts := _MARKED_WORD.fullmatch(word):
            ids = self[parts[1]] + self._direct(parts[2])
        else:
            ids = self._direct(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self._direct(text)
        first, *rest = _NEXT_WORD.split(text)
        return (self._direct(first) if first else b"") + b"".join(map(self.__getitem__, rest))


_words: dict[str, SpacedWords] = {}


def spaced_words(path: str) -> SpacedWords:
    """The worker's remembered words for a tokenizer file, kept from task to task."""
    if path not in _words:
        _words[path] = SpacedWords(path)
    return _words[path]


@dataclass
class Plan:
    """Where pieces go: ranks from ``rank`` on of one length fill as many sequences from ``sequence`` on, at ``offset``."""

    length: list[int] = field(default_factory=list)
    rank: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    sequences: int = 0

    def add(self, *run: int) -> None:
        for column, value in zip((self.length, self.rank, self.sequence, self.offset), run, strict=True):
            column.append(value)


def plan_sequences(
    counts: dict[int, int],
    capacity: int,
    most_documents: int | None = None,
    most_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
) -> Plan:
    """Assign ``counts[length]`` pieces of every length to as few sequences as best fit finds.

    Of the open sequences with room for a piece in every capacity, the one whose
    room left over has the smallest norm takes it; ``weights`` say how much
    tokens, documents and attention cost count in that norm.  Without a limit of
    their own, documents and attention never keep out a piece for which there are
    tokens.  Raises ``ValueError`` where a piece alone exceeds a capacity.
    """
    full = np.array([capacity, most_documents or capacity, most_attention or capacity**2], dtype=np.int64)
    scale = np.sqrt(np.array(weights)) / full
    plan = Plan()
    room = np.empty((0, 3), np.int64)  # of one sequence of each group of sequences filled alike
    many, first = np.empty(0, np.int64), np.empty(0, np.int64)
    for length in sorted(counts, reverse=True):
        piece = np.array([length, 1, length * length])
        if (piece > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        usable = (room[:, 0] > 0) & (room[:, 1] > 0)
        room, many, first = room[usable], many[usable], first[usable]
        rank, left = 0, counts[length]
        fits = (room >= piece).all(axis=1)
        norm = np.where(fits, (((room - piece) * scale) ** 2).sum(axis=1), np.inf)
        while left and len(norm) and (at := int(norm.argmin())) >= 0 and norm[at] < np.inf:
            taken = min(left, int(many[at]))
            plan.add(length, rank, int(first[at]), int(capacity - room[at, 0]))
            rank, left = rank + taken, left - taken
            if taken < many[at]:
                room, norm = np.vstack([room, room[at]]), np.append(norm, norm[at])
                many, first = np.append(many, many[at] - taken), np.append(first, first[at] + taken)
                many[at] = taken
            room[at] -= piece
            norm[at] = (((room[at] - piece) * scale) ** 2).sum() if (room[at] >= piece).all() else np.inf
        each = int((full // piece).min())
        for opened, inside in ((left // each, each), (1, left % each)):
            if not opened or not inside:
                continue
            for place in range(inside):
                plan.add(length, rank, plan.sequences, place * length)
                rank += opened
            room = np.vstack([room, full - inside * piece])
            many, first = np.append(many, opened), np.append(first, plan.sequences)
            plan.sequences += opened
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Every document's token ids with its end id, longer ones cut into pieces of ``capacity`` after a shorter first one.

    ``part`` and ``nth`` number the pieces of each length: ``nth`` counts within
    one ``part``, a share of the input read by one task.
    """
    end = END_ID.to_bytes(4, "little")
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, seen = spaced_words(tokenizer_file), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, pieces, starts, lengths, ids, nth = [], [], [], [], [], []
                for row, text in enumerate(batch.column(1).slice(at, 500), at):
                    encoded = words.encode(text.as_py() or "") + end
                    total = len(encoded) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                        ids.append(encoded[4 * start : 4 * stop])
                        nth.append(seen[stop - start])
                        seen[stop - start] += 1
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
                columns += [*map(pa.array, (starts, lengths, ids)), pa.array([part] * len(rows), pa.int32()), pa.array(nth)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids", "part", "nth"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids binary, part int, nth long"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    most_documents: int | None = None,
    most_attention: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document's tokens into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``tokenizer_file`` must be readable on every executor and defaults to the
    byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.  Returns one
    row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``sequence_id`` (from 0, without gaps) and ``offset`` in the sequence.  Only
    documents longer than ``capacity`` have more than one piece.  A null or empty
    text is its end id alone.  Repeated rows are packed each; other columns are
    ignored; an empty table gives no rows.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written(tokenized_pieces(docs, path, capacity, id_col, text_col), "pieces")
    shares = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = written(shares.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    # One row for each length, so at most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity, most_documents, most_attention)
    runs = pd.DataFrame({"length": plan.length, "rank": plan.rank, "sequence": plan.sequence, "offset": plan.offset})
    runs = runs.sort_values(["length", "rank"])
    lengths, ranks, sequences, offsets = (runs[c].to_numpy(np.int64) for c in runs.columns)
    starts = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.empty(len(length), np.int64)
        for one in length.unique():
            here = (length == one).to_numpy()
            low, high = starts[one], starts[one + 1]
            found[here] = low + np.searchsorted(ranks[low:high], rank[here], side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[found] + rank - ranks[found], "offset": offsets[found]})

    placed = pieces.join(shares.select("length", "part", "before"), ["length", "part"])
    placed = placed.withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "place.*")
