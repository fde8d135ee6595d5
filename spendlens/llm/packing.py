"""Sequence packing by power-of-two decomposition.

Every document's token ids are cut into pieces whose lengths are the binary
digits of its token count: as many full sequences as fit, then one piece for
each power of two in the rest.  A piece is a training sequence of its own, so
no sequence crosses documents and none needs padding; sequences of equal length
form a bucket, from which batches are drawn.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Id that ends every document.
END_ID = 1
#: Words whose ids a Python worker remembers at once.
REMEMBERED_WORDS = 1_200_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = re.compile(f"[{_LETTERS}]+")
_MARKED_WORD = re.compile(f"([{_LETTERS}]+)([.,;:!?|#$%&*]+)")
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
#: Byte-level vocabularies write bytes without a visible character as characters from 256 on.
_BYTE_NAMES = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit bytes.

    The tokenizer never joins text across white space, so a text's ids are
    those of its words in order.  Letters and the marks that follow them are
    separate pieces too, which lets both be looked up alone.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if _WORD.fullmatch(word):
            named = word.lower().encode().decode("latin-1").translate(_BYTE_NAMES)
            ids = [t.id for t in self.model.tokenize(named)]
        elif parts := _MARKED_WORD.fullmatch(word):
            self[word] = found = self[parts[1]] + self[parts[2]]
            return found
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = b"".join(i.to_bytes(4, "little") for i in ids)
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_words: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's remembered words for a tokenizer file, kept from task to task."""
    if path not in _words:
        _words[path] = WordIds(path)
    return _words[path]


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Full sequences of ``longest`` tokens, then the powers of two that sum to the rest."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    longest: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    ``longest`` must be a power of two.  ``tokenizer_file`` must be readable
    on every executor and defaults to the word-level vocabulary in the folder
    that ``TOKENIZER_DIR`` names.  Returns one row per sequence: ``id_col``,
    ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit token ids), ``doc_tokens`` (ids of the whole document, its
    end id included), ``sequence_id`` and ``offset`` (always 0).  Sequence ids
    of one length are one range, in order of length.  A null or empty text is
    its end id alone.  Repeated rows are packed each; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = END_ID.to_bytes(4, "little")
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = word_ids(path), TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows, starts, lengths, ids, totals, numbers = [], [], [], [], [], []
                for row, text in enumerate(batch.column(1).slice(at, 500), at):
                    encoded = words.encode(text.as_py() or "") + end
                    start, total = 0, len(encoded) // 4
                    for length in piece_lengths(total, longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        ids.append(encoded[4 * start : 4 * (start + length)])
                        totals.append(total)
                        numbers.append((length.bit_length() - 1) << 58 | number)
                        start, number = start + length, number + 1
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, (starts, lengths, ids, totals, numbers))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "length", "ids", "doc_tokens", "sequence_id"])

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long"
    )
    return packed.withColumnRenamed("id", id_col).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed sequences with one folder for each length, to draw batches from."""
    packed.write.partitionBy("length").parquet(path)
