"""Best-fit packing, spelling variants and whitening against plain versions.

All texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import best_fit, spelling, whitening


def _sequences(packed) -> dict[int, list]:
    found: dict[int, list] = {}
    for row in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sum(r["length"] for r in found.get(row["sequence_id"], []))
        found.setdefault(row["sequence_id"], []).append(row)
    return found


def test_packed_ids_are_those_of_the_tokenizer_and_fill_the_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(3)
    odd = ["", " ", "  two  spaces ", "a\n b\n\n c \n \n d", "Don't (stop), it's «été» 12,5 €", "x<|endoftext|>y", "½ ² ① 漢字 🙂 é", "\t\x1c\x85 z", "A" * 5000]
    alphabet = ["word", "Other", " ", "  ", "\n", ",", "'s", "9", "é", "　", "?!", " "]
    texts = [None, *odd, *("".join(draw.choices(alphabet, k=draw.randint(1, 400))) for _ in range(60))]
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)] + [(3, odd[2], None, 1), (None, "no id", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, length int").repartition(3)
    packed = best_fit.pack_documents(docs, capacity=64).collect()
    pieces: dict = {}
    for row in sorted(packed, key=lambda r: r["piece"]):
        pieces.setdefault(row["doc_id"], []).append(row)
    for i, text in enumerate(texts):
        if i == 3:
            continue
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, best_fit.END_ID]
        assert np.frombuffer(b"".join(r["ids"] for r in pieces[i]), "<u4").tolist() == ids
        assert [r["length"] for r in pieces[i][1:]] == [64] * (len(pieces[i]) - 1)
        assert [r["start"] for r in pieces[i]] == [sum(r["length"] for r in pieces[i][:k]) for k in range(len(pieces[i]))]
    sequences = _sequences(packed)
    assert sorted(sequences) == list(range(len(sequences))) and len(pieces[None]) == 1 and len(pieces[3]) == 2
    assert max(sum(r["length"] for r in s) for s in sequences.values()) <= 64
    assert best_fit.pack_documents(docs.where("false"), capacity=64).count() == 0


def _filled(plan, counts) -> dict[int, list[int]]:
    """The lengths in every sequence, each piece looked up by its rank."""
    found: dict[int, list[int]] = {}
    runs = sorted(zip(plan.length, plan.rank, plan.sequence, plan.offset, strict=True))
    for (length, rank, sequence, _), after in zip(runs, [*runs[1:], (0, 0, 0, 0)], strict=True):
        end = after[1] if after[0] == length else counts[length]
        for k in range(end - rank):
            found.setdefault(sequence + k, []).append(length)
    return found


def test_every_capacity_holds_and_few_sequences_are_used():
    draw = np.random.default_rng(1)
    counts = Counter(np.clip(draw.lognormal(3, 1, 5000).astype(int) + 1, 1, 256).tolist())
    tokens = sum(length * n for length, n in counts.items())
    free = best_fit.plan_sequences(counts, 256)
    assert free.sequences <= tokens / 256 * 1.01 + 1
    tight = best_fit.plan_sequences(counts, 256, most_documents=6, most_attention=70_000, weights=(1, 0.5, 0.5))
    for plan, documents, attention in ((free, 256, 256**2), (tight, 6, 70_000)):
        filled = _filled(plan, counts)
        assert Counter(x for s in filled.values() for x in s) == counts and len(filled) == plan.sequences
        assert all(sum(s) <= 256 and len(s) <= documents and sum(x * x for x in s) <= attention for s in filled.values())
    with pytest.raises(ValueError, match="exceeds"):
        best_fit.plan_sequences({100: 1}, 256, most_attention=5000)


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_a_search_of_all_pairs(spark):
    draw = random.Random(7)
    words = {"".join(draw.choices("aab", k=draw.randint(2, 7))): draw.choice([2, 5, 60, 700, 9000]) for _ in range(250)}
    words |= {"straße": 50, "strasse": 3, "strase": 2, "éa": 100, "êa": 1}
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    form = {}
    for word, n in words.items():
        near = [w for w in words if _near(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        if best and words[best] >= 10 * n:
            form[word] = best
        row = next(r for r in found if r["word"] == word)
        assert (row["n"], row["n_near"], row["form"], row["form_n"]) == (n, len(near), form.get(word), words.get(form.get(word)))
    for row in found:
        root = row["word"]
        while root in form:
            root = form[root]
        assert row["root"] == root
    assert len(found) == len(words) and any(row["root"] != row["form"] for row in found if row["form"])
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße, STRASSE 漢Ünder-9under x", None, "", "straße÷straße", "Ünder " * 3, "Ünder " * 3]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = {r["word"]: r["n"] for r in spelling.count_words(docs, least_letters=5, least_count=1).collect()}
    assert counts == {"straße": 1, "strasse": 1, "Ünder": 7, "under": 1, "straße÷straße": 1}


def _whitened(spark, rows: list, components: int = 32, **options):
    df = spark.createDataFrame([(i, x, 1) for i, x in enumerate(rows)], "vec_id long, x array<bigint>, n int").repartition(3)
    return whitening.whiten(df, components, **options).toPandas()


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    draw = np.random.default_rng(2)
    x = (draw.normal(size=(700, 12)) @ draw.normal(size=(12, 12)) * 40).astype(int) + 1_000_000
    x[50:80] = x[50]
    found = _whitened(spark, [*x.tolist(), None], components=5)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 700)
    expected = centred @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    white = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-10)
    assert np.allclose(found.explained[:5], values[::-1][:5] / values.sum()) and found.identity_error.max() < 1e-10
    exact = {i: sum((700 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for i, row in enumerate(x)}
    assert all(exact[i] == d for i, d in zip(found.vec_id, found.deviation)) and len(found) == 3500


def test_equal_variances_and_constant_dimensions(spark):
    # Every sign pattern once: four directions of equal variance, one without any.
    x = [[1 if i >> b & 1 else -1 for b in range(4)] + [7] for i in range(16)]
    found = _whitened(spark, x)
    assert found.component.max() == 4 and np.allclose(found.explained, 0.25) and found.identity_error.max() < 1e-10
    assert _whitened(spark, [[3, 4]] * 5).empty and _whitened(spark, []).empty and _whitened(spark, [None, []]).empty
    with pytest.raises(ValueError, match="different lengths"):
        _whitened(spark, [[1], [1, 2]])


def test_only_finite_vectors_are_usable(spark):
    rows = [(0, [0.5, -0.51]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("-inf"), 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").where(whitening.usable("embedding"))
    assert df.select(whitening.fixed_point("embedding", 64, 100)).collect() == [([132, 67],)]
