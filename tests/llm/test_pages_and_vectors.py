"""Web archives, page texts and nearest neighbours on small tables made up for the tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm import html_text, neighbours, warc

ARTICLE = "<html><body><nav><a href=x>Home</a></nav><div class='ad'>Buy</div><article><h1>Title</h1><p>First &amp; best<br>line.<p>Second.</article><footer>(c)</footer></body></html>"


def test_archives_give_every_page_back(spark, tmp_out):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "u1", long), (2, "u2", long), (2, "u2", long), (3, "u3", "short"), (4, "u4", "short"), (5, None, None), (None, "u6", "x" * 2000 + "\r\n"), (7, "u7", "\r\n\r\n" * 300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(pages), f"{tmp_out}/a")
    archived = warc.read_archives(spark, f"{tmp_out}/a")
    found = sorted((r["page_id"] or "", r["record_type"], r["refers_to"] or "", r["payload_bytes"]) for r in warc.archived_headers(archived).collect())
    size = len(long.encode())
    assert found == [("", "response", "", 2002), ("1", "revisit", "2", size), ("2", "response", "", size), ("2", "revisit", "2", size), ("3", "response", "", 5), ("4", "response", "", 5), ("5", "response", "", 0), ("7", "response", "", 1200)]
    payloads = {r["page_id"]: r["payload"].decode() for r in archived.where("record_type = 'response'").collect()}
    assert payloads["2"] == long and payloads["7"] == "\r\n\r\n" * 300


def test_only_repeated_payloads_are_marked_to_move(spark):
    rows = [(i, f"u{i}", str(i // 2 if i < 20 else i) * 1500) for i in range(300)]
    records = warc._records(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html")
    repeated = warc._repeated(warc._headers(records))
    plan = repeated._sc._jvm.PythonSQLUtils.explainString(repeated._jdf.queryExecution(), "formatted")
    moved = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved and not any("payload#" in columns for columns in moved)
    marked = {r["page_id"] for r in warc._marked(records, repeated).where("marked").collect()}
    assert marked >= set(range(20)) and len(marked) < 25


def test_archives_of_no_pages_are_empty(spark, tmp_out):
    pages = spark.createDataFrame([], "page_id long, url string, html string, payload string, block int, marked int")
    warc.write_archives(warc.resolve_revisits(pages), f"{tmp_out}/none")
    assert warc.archived_headers(warc.read_archives(spark, f"{tmp_out}/none")).count() == 0


def test_stored_responses_are_http_messages(spark, tmp_out):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>é</p>", 5)], "page_id long, url string, html string, block int")
    warc.write_archives(warc.resolve_revisits(pages), f"{tmp_out}/http")
    text = "".join(r[0] for r in spark.read.text(f"{tmp_out}/http", wholetext=True).collect())
    headers, message, payload = text.rstrip().split("\r\n\r\n")
    assert "Content-Type: application/http; msgtype=response" in headers and payload == "<p>é</p>"
    assert message.startswith("HTTP/1.1 200 OK\r\n") and message.endswith("Content-Length: 9")
    assert f"Content-Length: {len((message + payload).encode()) + 4}" in headers


def test_main_text_leaves_out_the_surroundings(spark):
    pages = spark.createDataFrame([(i, ARTICLE) for i in range(20)] + [(20, None), (21, ""), (22, "<p>cut <b")], "page_id long, html string")
    model = html_text.train(pages)
    texts = {r["page_id"]: r["text"] for r in html_text.extract(pages, model).collect()}
    assert texts[0] == "Title\nFirst & best line.\nSecond." and texts[20] == texts[21] == ""
    assert model.text("<main><p>Text.</p><aside><p>Side.</p></aside><div class='comments'><p>Nice!</p></div></main>") == "Text."


LAYOUTS = [
    "<div class='layout with-sidebar'>{}</div>",
    "<div class='content no-sidebar'>{}</div>",
    "<form id=aspnetForm>{}</form>",
    "<div id=page class='has-banner comments-open'>{}</div>",
    "{}<div class=rail><h3>More</h3><p>Unlisted box with some words.</p><p>Another one.</p></div>",
    "{}<noscript><p>Please enable scripts.</p></noscript><div hidden><p>Unseen text.</p></div><p style='display: none'>Nor this.</p>",
    "{}<div id=comments>" + "<article class=comment><p>A reader wrote this long remark about it.</p></article>" * 30 + "</div>",
]


def test_layouts_keep_their_article_and_leave_out_the_rest(spark):
    pages = spark.createDataFrame([(i, ARTICLE) for i in range(20)], "page_id long, html string")
    article = "<nav><a href=x>Home</a></nav><article class='post comments-open'><h1>Title</h1><p>First part of it.</p><p>Second part of it.</p></article><footer>(c)</footer>"
    unmarked = article.replace("article", "div")
    for model in (html_text.train(pages), html_text.train(pages.where("false"))):
        for layout in LAYOUTS:
            assert model.text(f"<html><body>{layout.format(article)}</body></html>") == "Title\nFirst part of it.\nSecond part of it.", layout
        for layout in LAYOUTS[:4]:
            assert model.text(f"<html><body>{layout.format(unmarked)}</body></html>") == "Title\nFirst part of it.\nSecond part of it.", layout
    assert html_text.extract(pages.where("false"), html_text.train(pages)).count() == 0


def test_marginals_equal_the_sum_over_all_labelings():
    model = html_text.ContentModel(html_text.count_labels(html_text.parse(ARTICLE)))
    page = html_text.parse("<div><p>some text</p><ul><li>a</li></ul></div>")
    n = len(page.blocks)
    weights = np.zeros((n, 2))
    for labels in np.ndindex(*[2] * n):
        weight = np.prod([model.evidence(b) if y else 1.0 for b, y in zip(page.blocks, labels, strict=True)])
        weight *= np.prod([model.edges[labels[b.parent]][y] for b, y in zip(page.blocks[1:], labels[1:], strict=True)])
        weights[range(n), labels] += weight
    assert np.allclose(model.marginals(page), weights[:, 1] / weights.sum(axis=1))


def test_neighbours_reach_the_recall_and_skip_unusable_vectors(spark):
    draw = np.random.default_rng(0)
    vectors = draw.normal(size=(3000, 32)) * draw.uniform(0.5, 2, size=(3000, 1))
    vectors[100:400] = vectors[100]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (None, [1.0] * 32)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, nearest=20).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    hits = 0
    for query, near in found.items():
        exact = vectors @ vectors[query]
        exact[query] = -np.inf
        best = np.lexsort((np.arange(3000), -exact))[:20]
        hits += len({i for i, _ in near} & set(best.tolist()))
        assert len(near) == 20 and np.allclose([s for _, s in near], exact[[i for i, _ in near]])
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    assert len(found) == 150 and hits / 3000 >= 0.9


def test_few_vectors_are_all_found(spark):
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert neighbours.nearest_neighbours(df, F.col("vec_id") == 0).count() == 4
    assert neighbours.nearest_neighbours(df.where("false"), F.col("vec_id") == 0).count() == 0


def _recall(spark, vectors: np.ndarray, **options) -> tuple[float, int]:
    """The part of the true 20 neighbours found for every twentieth vector, and the least number found for one."""
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found: dict[int, set] = {i: set() for i in range(0, len(vectors), 20)}
    for row in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, nearest=20, **options).collect():
        found[row["query_id"]].add(row["vec_id"])
    hits = 0
    for query, near in found.items():
        exact = vectors @ vectors[query]
        exact[query] = -np.inf
        hits += len(near & set(np.argsort(-exact)[:20].tolist()))
    return hits / 20 / len(found), min(map(len, found.values()))


def test_neighbours_at_wide_angles_are_found(spark):
    assert _recall(spark, np.random.default_rng(2).normal(size=(6000, 500)))[0] >= 0.9


def test_tables_and_axes_follow_from_the_measured_recall(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(100, 32))
    vectors = np.repeat(centres, 40, axis=0) + 0.3 * draw.normal(size=(4000, 32))
    plans, choose = [], neighbours.cheapest_plan
    monkeypatch.setattr(neighbours, "COPY", 0)
    monkeypatch.setattr(neighbours, "cheapest_plan", lambda *a: plans.append(choose(*a)) or plans[-1])
    assert _recall(spark, vectors)[0] >= 0.9
    assert plans[0][0] > 0 and plans[0][0] * plans[0][1] < 64


def test_one_long_vector_does_not_hide_the_others(spark, monkeypatch):
    draw = np.random.default_rng(3)
    vectors = np.repeat(draw.normal(size=(100, 32)), 40, axis=0) + 0.3 * draw.normal(size=(4000, 32))
    vectors[7] *= 50
    monkeypatch.setattr(neighbours, "COPY", 0)
    recall, fewest = _recall(spark, vectors)
    assert recall >= 0.9 and fewest == 20


def test_queries_with_too_few_neighbours_search_everything(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "cheapest_plan", lambda *a: (1, 1))
    assert _recall(spark, np.random.default_rng(4).normal(size=(1000, 32)))[1] == 20
