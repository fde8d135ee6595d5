"""Document operators against brute force on small, odd tables.

All texts, addresses, numbers and keys below are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from spendlens.llm import decontaminate, language, packing, pii, quality, secret_scan, simhash
from spendlens.llm.components import component_roots

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMPTY_KINDS = [None, "", " \n\t ", "one", "One two"]


def _text(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    texts = [*EMPTY_KINDS, *(_text(draw, draw.randint(5, 200)) for _ in range(30)), _text(draw, 20_000)]
    texts += [texts[8], texts[8] + " changed", texts[9].upper(), None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, texts[10], None, None, None), (3, "one", "en", "s", 3), (3, "one", "en", "s", 3)]
    return spark.createDataFrame(rows, SCHEMA)


def _plain_simhash(text: str | None) -> int:
    lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", lowered)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(docs):
    rows = docs.collect()
    prints = [_plain_simhash(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r["doc_id"] for r, h in zip(rows, group, strict=True) if h == g and r["doc_id"] is not None), default=None) for g in group}
    expected = sorted(str((r["doc_id"], f, least[g])) for r, f, g in zip(rows, prints, group, strict=True))
    found = simhash.near_duplicate_groups(docs).collect()
    assert sorted(str((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"])) for r in found) == expected


def test_long_posting_lists_are_compared_in_blocks(spark):
    draw = random.Random(1)
    centre = draw.getrandbits(63)
    near = {centre ^ (1 << draw.randrange(60)) ^ (1 << draw.randrange(60)) for _ in range(300)} | {draw.getrandbits(63) for _ in range(50)}
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in near], "fingerprint long"), 3, block=40)
    roots = {r["node"]: r["low"] for r in component_roots(links).collect()}
    rest, groups = set(near), []
    while rest:
        group, queue = set(), [rest.pop()]
        while queue:
            one = queue.pop()
            group.add(one)
            close = {x for x in rest if (x ^ one).bit_count() <= 3}
            rest -= close
            queue += close
        groups.append(frozenset(group))
    assert {frozenset(x for x in near if roots.get(x, x) == r) for r in {roots.get(x, x) for x in near}} == set(groups)


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    groups = simhash.near_duplicate_groups(docs).select("component_key").distinct().count()
    assert kept.count() == groups


def test_contamination_equals_a_window_search(spark, docs):
    draw = random.Random(5)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id > 5 and doc_id < 30").collect()}
    items = [(1, " ".join(texts[9].split()[:20])), (2, "One, two"), (3, ""), (4, None), (5, _text(draw, 30)), (1, " ".join(texts[9].split()[:20]))]
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = set()
    for _, text in items:
        terms = decontaminate.words(text)
        windows |= {tuple(terms[i : i + 13]) for i in range(max(1, len(terms) - 12))} if terms else set()
    expected = []
    for row in docs.collect():
        terms, hit = decontaminate.words(row["text"]), set()
        for size in {len(w) for w in windows}:
            for i in range(len(terms) - size + 1):
                hit |= set(range(i, i + size)) if tuple(terms[i : i + size]) in windows else set()
        expected.append(str((row["doc_id"], len(terms), len(hit), len(hit) > 0 and 20 * len(hit) >= len(terms))))
    assert sorted(str((r["doc_id"], r["n_words"], r["n_hit"], r["contaminated"])) for r in found) == sorted(expected)
    runs = [(str(i), b" %b " % b" ".join(t[at : at + 13])) for i, t in ((i, decontaminate.words(t)) for i, t in items) if t for at in range(max(1, len(t) - 12))]
    whole = {r["doc_id"]: b" %b " % b" ".join(decontaminate.words(r["text"])) for r in docs.where("doc_id != 3").collect()}
    matched = {r["doc_id"]: r["items"] for r in found if r["doc_id"] in whole}
    assert matched == {k: sorted({i for i, run in runs if run in text}) for k, text in whole.items()}


def test_proximity_matches_equal_a_search_of_every_document(spark):
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choices("abcdefghijkl", range(1, 13), k=n))
    docs = {i: text(draw.randint(0, 40)) for i in range(200)}
    items = {i: text(6) + " unheard" * (i % 2) for i in range(20)}
    df = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    found = decontaminate.contamination(df(docs, "doc_id").repartition(3), df(items, "item_id"), rarest=3, within=4)
    totals = {t: sum(d.split().count(t) for d in docs.values()) for t in "abcdefghijkl"}
    expected = {}
    for key, doc in docs.items():
        terms, near = doc.split(), []
        for item, asked in items.items():
            rare = sorted({t for t in asked.split() if totals.get(t)}, key=lambda t: (totals[t], t))[:3]
            around = [set(terms[max(0, i - 4) : i + 5]) for i, t in enumerate(terms) if t == rare[0]]
            near += [str(item)] * (len(rare) == 3 and any(set(rare) <= a for a in around))
        expected[key] = sorted(near)
    assert any(expected.values())
    assert {r["doc_id"]: r["near_items"] for r in found.collect()} == expected


def test_proximity_matches_do_not_need_the_order(spark):
    docs = spark.createDataFrame([(1, "zulu a b yankee c xray"), (2, "zulu " + "a " * 60 + "yankee xray"), (3, "a b c")], "doc_id long, text string")
    tests = spark.createDataFrame([(7, "xray a yankee b zulu")], "item_id long, text string")
    index = decontaminate.build_index(docs)
    near = decontaminate.find_passages(index, tests, rarest=3, within=10).where("kind = 'proximity'")
    assert [r["id"] for r in near.join(decontaminate.indexed_documents(index), ["shard", "place"]).collect()] == [1]


def test_packing_gives_every_token_back(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    marked = docs.limit(2).select(*[F.lit(v).alias(c) for c, v in (("doc_id", 700), ("text", "a <|endoftext|> b<|EndOfText|>c. <|startoftext|>!"))])
    docs = docs.select("doc_id", "text").unionByName(marked.limit(1))
    packed = packing.pack_documents(docs.where("doc_id != 3"), longest=256).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id != 3").collect()}
    ids: dict[int, list[int]] = {k: [] for k in texts}
    for row in sorted(packed, key=lambda r: (r["doc_id"], r["start"])):
        assert row["start"] == len(ids[row["doc_id"]]) and row["length"].bit_count() == 1 and row["length"] <= 256
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert ids == {k: [*plain.encode(t, add_special_tokens=False).ids, 1] for k, t in texts.items()}
    assert len({r["sequence_id"] for r in packed}) == len(packed)


def test_languages_are_told_apart(spark):
    draw = random.Random(3)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "éèàùß"}
    rows = [(i, " ".join("".join(draw.choices(letters[k], k=4)) for _ in range(60)), k) for i, k in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34 ½²①!!", None), (None, "", None)], "doc_id long, text string, lang string")
    learned = language.train(docs.where("doc_id % 4 != 2"), F.col("doc_id"))
    found = language.identify(docs, learned).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] is not None and r["doc_id"] < 900)
    assert [r["lang_pred"] for r in found if r["doc_id"] is None or r["doc_id"] >= 900] == ["und"] * 3
    other = spark.createDataFrame([(950, " ".join("".join(draw.choices("qrstuv", k=4)) for _ in range(60)), None)], docs.schema)
    assert language.keep_identified(docs.union(other)).count() == len(rows)


def test_any_number_of_languages_is_told_apart(spark):
    draw = random.Random(8)
    words = {f"l{n:03}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)] for n in range(130)}
    rows = [(i, " ".join(draw.choices(words[k], k=40)), k) for i, k in enumerate(list(words) * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, language.train(docs, F.col("doc_id"))).collect()
    assert len(found) == 520 and all(r["lang_pred"] == r["lang"] for r in found)


def test_quality_is_learned_from_whole_documents(spark):
    draw = random.Random(4)
    good = [_text(draw, 300) for _ in range(60)]
    bad = [_text(draw, 150) + " BUY!! NOW!!" * 60 + " " + _text(draw, 80) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120) if i % 5] + [(500, 1), (None, 0)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    held = [(scores[i] >= 0.5) == (i < 60) for i in range(0, 120, 5)]
    assert np.mean(held) > 0.95 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == 122


def test_quality_reads_the_wording(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(400)]
    good, bad = words[:200], words[200:]
    text = lambda own: " ".join(draw.choices(words, k=draw.randint(0, 200)) + draw.choices(own, k=60) + draw.choices(words, k=draw.randint(0, 200)))
    rows = [(i, text(good if i % 2 else bad), i % 2) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(docs.select("doc_id", "text"), docs.where("doc_id < 800").select("doc_id", "quality"), most_passages=3)
    judged = quality.score(docs.where("doc_id >= 800"), model).collect()
    assert sum((r["score"] > 0.5) == r["doc_id"] % 2 for r in judged) >= 180


def test_quality_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, id string, score string, label int")
    labels = spark.createDataFrame([], "doc_id long, quality int, text string, draw int")
    assert quality.score(docs, quality.train(docs, labels)).count() == 0


def test_personal_data_and_the_terms_that_reveal_it(spark):
    draw = random.Random(6)
    about = [f"{_text(draw, 30)} Quirinal mail jo.q@post.example.org {_text(draw, 30)}" for _ in range(6)]
    other = [_text(draw, 60) for _ in range(200)]
    odd = ["a@b.c.d@e.f x 1.2.3.4.5 999.1.1.1 x 4111 1111 1111 1111, +49 (30) 1234-567.", "é" * 50 + " a_b@c-d.ee", None, "", "Quirinal alone", "9" * 50_000]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate([*about, *other, *odd])], "doc_id long, text string, n_chars long")
    found = {r["doc_id"]: r for r in pii.find_personal_data(docs).collect()}
    spans = lambda i, kind: [(s["start"], s["end"]) for s in found[i][kind]]
    assert spans(206, "email") == [(0, 7), (7, 11)] or [s["found"] for s in found[206]["email"]] == ["a@b.c.d"]
    assert [s["found"] for s in found[206]["ip"]] == ["1.2.3.4"]
    assert [s["found"] for s in found[206]["card"]] == ["4111 1111 1111 1111"]
    assert [s["found"] for s in found[206]["phone"]] == ["+49 (30) 1234-567"]
    assert spans(207, "email") == [(51, 61)]
    assert found[210]["generalised"] or found[210]["removed"]
    assert not any(found[i]["generalised"] or found[i]["removed"] for i in range(6, 206))
    clean = {r["doc_id"]: r for r in pii.sanitise(docs).collect()}
    assert "post.example" not in clean[0]["text"] and "Quirinal" not in clean[0]["text"]
    assert clean[50]["text"] == other[44] and clean[208]["text"] is None and clean[206]["n_chars"] == len(clean[206]["text"])


#: The rules for each kind, written as plainly as possible.
PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, digits: max(map(int, found.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda found, digits: 16 <= len(digits) <= 19 and _luhn(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda found, digits: 8 <= len(digits) <= 15),
}


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_spans_equal_a_plain_search_and_their_replacement(spark):
    draw = random.Random(12)
    parts = ["a", "b_", "@", "@", ".", ".", "-", " ", " ", "+", "(", ")", "7", "25", "4111 1111 1111 1111", "10.2.3.4", "x@y.zz", "é", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 80))) for _ in range(400)]
    texts.append("".join(draw.choices(parts, k=30_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.with_personal_data(docs)
    labels = {k: f"<{k}>" for k in PLAIN}
    for row in found.select("*", pii._redacted(labels).alias("clean")).collect():
        every = []
        for kind, (pattern, genuine) in PLAIN.items():
            spans = [(m.start(), m.end()) for m in re.finditer(pattern, row["text"]) if genuine(m[0], re.sub("[^0-9]", "", m[0]))]
            assert [(s["start"], s["end"]) for s in row[kind]] == spans, (kind, row["text"])
            every += [(start, end, labels[kind]) for start, end in spans]
        clean, at = "", 0
        for start, end, label in sorted(every):
            clean += row["text"][at:start] + (label if start >= at else "")
            at = max(at, end)
        assert row["clean"] == clean + row["text"][at:]


def test_a_text_of_many_numbers_takes_seconds(spark):
    text = " ".join(str(10 + i % 90) for i in range(400_000)) + " 10.0.0.1"
    start = time.monotonic()
    row = pii.with_personal_data(spark.createDataFrame([(text,)], "text string")).select("card", "ip").first()
    assert not row["card"] and row["ip"][0]["end"] == len(text) and time.monotonic() - start < 60


def test_short_names_count_as_terms(spark):
    draw = random.Random(7)
    assert {"ng", "王伟"} <= _revealing(spark, [f"Ng 王伟 {_text(draw, 40)} jo.q@post.example.org" for _ in range(6)])


def _revealing(spark, texts: list[str]) -> set[str]:
    draw = random.Random(9)
    docs = spark.createDataFrame([(t,) for t in [*texts, *(_text(draw, 60) for _ in range(300))]], "text string")
    return {r["term"] for r in pii.disclosing_terms(docs)[0].collect()}


def test_copies_do_not_hide_a_revealing_term(spark):
    draw = random.Random(7)
    about = [f"{_text(draw, 40)} Quirinal mail jo.q@post.example.org {_text(draw, 40)}" for _ in range(6)]
    assert "quirinal" in _revealing(spark, about + about[:1] * 200)
    assert "quirinal" in _revealing(spark, about + [f"{about[0]} {_text(draw, 1)}" for _ in range(100)])
    assert "quirinal" not in _revealing(spark, [f"{about[0]} {_text(draw, 1)}" for _ in range(100)])


def test_revealing_terms_stand_anywhere_in_the_text(spark):
    draw = random.Random(7)
    assert "quirinal" in _revealing(spark, [f"Quirinal {_text(draw, 80)} jo.q@post.example.org" for _ in range(6)])
    assert "quirinal" in _revealing(spark, [f"Quirinal jo.q@post.example.org {_text(draw, 80)}" for _ in range(6)])


def test_secrets_are_found_through_the_index(spark):
    texts = ['API_KEY = "abcdef123"', "token: abc", "AKIA" + "Q7" * 8, "f" * 24 + " " + "a" * 23, None, "", "tok en secre t", "x" * 100_000 + "password=hunter22"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(docs).collect()}
    hits = {(i, rule.name) for i, r in found.items() for rule in secret_scan.RULES if r[rule.name]}
    assert hits == {(0, "assign"), (2, "access"), (3, "hex"), (7, "assign")}
    assert found[7]["assign"][0]["start"] == 100_000


def test_trigram_queries_hold_for_every_rule():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == frozenset()
    assert secret_scan.trigram_query("AKIA[A-Z0-9]+") == {frozenset({"aki", "kia"})}
    assert secret_scan.trigram_query("(abcd|xyz)=") == {frozenset({"abc", "bcd", "cd="}), frozenset({"xyz", "yz="})}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicate_groups(none).count() == 0
    assert decontaminate.contamination(none, tests).count() == 0
    assert decontaminate.contamination(docs, tests).where("contaminated").count() == 0
    assert packing.pack_documents(none).count() == 0
    assert language.keep_identified(none).count() == 0
    assert pii.sanitise(none).count() == 0
    assert secret_scan.find_secrets(none).count() == 0


def test_extra_columns_may_have_any_name(spark, docs):
    names = ["kept_id", "kept_key", "id", "low", "body", "text_key", "rules", "hex", "email", "removed", "score", "items", "place", "doc"]
    wide = docs.withColumns({n: F.lit("own") for n in names})
    tests = docs.select(F.col("doc_id").alias("item_id"), "text").where("item_id = 9")
    for kept in (
        simhash.keep_one_of_each_group(wide),
        decontaminate.drop_contaminated(wide, tests),
        pii.sanitise(wide),
        language.keep_identified(wide),
    ):
        assert kept.columns == wide.columns
        assert kept.count() == kept.where(" and ".join(f"`{n}` = 'own'" for n in names)).count() > 0
    assert pii.find_personal_data(wide).count() == secret_scan.find_secrets(wide).count() == docs.count()
