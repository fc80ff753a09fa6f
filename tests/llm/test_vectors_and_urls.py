"""Neighbour search, URL verdicts, components and the pipeline. All rows are made up."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from yearpanel.llm import components, neighbours, url_filter


def test_neighbours_reach_their_recall(spark):
    draw = np.random.default_rng(1)
    rows = draw.standard_normal((3000, 16))
    rows[100:400] = rows[100]  # one vector many times
    table = [(i, row.tolist()) for i, row in enumerate(rows)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [None] * 16), (9004, [float("nan")] * 16), (9005, [1.0])]
    vectors = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), bucket_size=100).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    hits = 0
    for query in range(0, 3000, 20):
        scores = (rows * rows[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        assert [rank for rank, _ in sorted(found[query])] == list(range(1, 21))
        hits += len(set(best) & {v for _, v in found[query]})
    assert hits >= 0.9 * 20 * 150
    few = vectors.where("vec_id < 5 or vec_id > 9000")
    assert neighbours.nearest_neighbours(few, few.where("vec_id = 0")).count() == 4


def test_the_index_visits_little_of_grouped_vectors():
    draw = np.random.default_rng(2)
    rows = (draw.standard_normal((200, 32))[:, None] + 0.1 * draw.standard_normal((200, 20, 32))).reshape(-1, 32)
    draw.shuffle(rows)
    scores = rows[:50] @ rows.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1)[:, :10]
    length = np.linalg.norm(rows, axis=1).max()
    index, probes = neighbours.fitted_index(rows, 50, rows[near.ravel()], np.repeat(np.arange(50), 10), 8, length, 0.9)
    home = index.buckets(rows)
    keys = [[neighbours.bucket_keys(neighbours.likely_buckets(p, probes), t) for t, p in enumerate(q)] for q in index.places(rows[:50], True)]
    visited = np.array([[np.isin(home[:, t], k) for t, k in enumerate(query)] for query in keys])
    assert visited.sum() < 0.5 * 50 * len(rows)
    assert np.mean([visited[q].any(axis=0)[near[q]].mean() for q in range(50)]) >= 0.9


def test_queries_of_a_crowded_bucket_are_dealt_out(spark):
    draw = np.random.default_rng(4)
    rows = np.ones(8) + draw.standard_normal((400, 8)) * 1e-3  # all in one bucket
    vectors = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors, count=3, bucket_size=25, region_size=50)
    cogroup = next(x for x in found._jdf.queryExecution().toString().split("\n") if "FlatMapCoGroupsInArrow" in x)
    assert "query_part" in cogroup
    scores = rows @ rows.T
    np.fill_diagonal(scores, -np.inf)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    best = np.argsort(-scores, axis=1)[:, :3]
    assert np.mean([got.get((q, k + 1)) == best[q, k] for q in range(400) for k in range(3)]) > 0.9


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(i + 100, 100) for i in range(30)] + [(7, 7), (None, 3), (300, 300)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 0 for i in range(51)} | {i: 100 for i in range(100, 130)} | {300: 300}
    assert sorted(found) == sorted(expected.items())


def test_url_verdicts(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "http://WWW.A.net/x?q", ""), (2, "https://b.example.net/en/1", None), (3, None, None), (4, "no scheme", ""),
        (5, "http://ok.com/1", canonical.format("http://a.net/1")), (6, "http://fine.org/fr/2", canonical.format("http://ok.com/1")),
        (7, "http://bnet/", ""), (8, "http://a.net", ""),
    ], "page_id long, url string, html string")
    rules = (("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/"))
    rows = url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        1: ("www.a.net", "/x", "net/", "block"), 2: ("b.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("ok.com", "/1", None, "block"),
        6: ("fine.org", "/fr/2", "org/fr/", "allow"), 7: ("bnet", "/", None, "allow"), 8: ("a.net", "", None, "allow"),
    }


def test_relative_aliases_belong_to_their_page(spark):
    link = '<link rel="canonical" href="{}">'
    targets = {
        "/": "https://bad.net/", "/a?b=1": "https://bad.net/a?b=1", "c": "https://bad.net/x/c", "../c/.": "https://bad.net/c/",
        "//other.org/d": "https://other.org/d", "?q": "https://bad.net/x/y?q", "#part": "https://bad.net/x/y?z",
        "http://full.org/e": "http://full.org/e", "./": "https://bad.net/x/",
    }
    pages = spark.createDataFrame([("https://bad.net/x/y?z", link.format(t)) for t in targets], "url string, html string")
    assert sorted(r.alias for r in url_filter.page_links(pages).collect()) == sorted(targets.values())

    pages = spark.createDataFrame([
        (1, "https://bad.net/x", link.format("/")), (2, "https://good.com/x", link.format("/")),
        (3, "https://good.com/", ""), (4, "https://shop.com/old", link.format("/net")), (5, "https://shop.com/net", ""),
    ], "page_id long, url string, html string")
    rules = (("block", "net/"), ("block", "shop.com/net"))
    rows = url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "block"}


def test_only_real_tags_name_aliases(spark):
    tag = '<link rel="canonical" href="http://a.net/{}">'
    pages = {
        f"<!-- {tag.format(1)} -->": None, f"<!-- open {tag.format(2)}": None, f"<!-- -> -- > {tag.format(3)} -->": None,
        f"<SCRIPT type=x>var s = '{tag.format(4)}';</script >": None, f"<title>{tag.format(5)}</title>": None,
        f"<!-- {tag.format(6)} -->\n<style>\n</style>{tag.format(7)}": "http://a.net/7",
        f"<!-- <script> -->{tag.format(8)}<script></script>": "http://a.net/8",
        tag.format("?a=1&amp;b=2"): "http://a.net/?a=1&b=2", tag.format("?a=1&b=2"): "http://a.net/?a=1&b=2",
        tag.format("&#47;&#x2F;&#X2f;&#233;&#x1F642;"): "http://a.net////é🙂", tag.format("&#38;lt;"): "http://a.net/&lt;",
        tag.format("&amp;quot;&quot;&#0;&#x110000;"): 'http://a.net/&quot;"&#0;&#x110000;',
        '<meta http-equiv="refresh" content="0; url=/next?x=1&amp;y=2">': "http://b.com/next?x=1&y=2",
        "<!-- a " * 20_000: None, "": None,
    }
    rows = [(f"http://b.com/{i}?", html) for i, html in enumerate(pages)] + [("http://b.com/none", None)]
    found = url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.url: r.alias for r in found} == {url: a for (url, _), a in zip(rows, pages.values(), strict=False) if a}


def test_odd_page_tables(spark):
    schema = "page_id long, url string, html string, host string, rule string, component long"
    rows = [(1, "http://a.net/", None, "x", "y", 1), (1, "http://a.net/", None, "x", "y", 1), (None, None, "", None, None, None)]
    for pages, n in ((spark.createDataFrame(rows, schema), 3), (spark.createDataFrame([], schema), 0)):
        judged = url_filter.judge_urls(pages, (("block", "net/"),), url_filter.page_links(pages))
        assert [r.verdict for r in judged.orderBy("page_id").collect()] == ["allow", "block", "block"][:n]


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and after.count() > 0.5 * docs.count()
        docs = corpus_pipeline.stored(after, "stage")
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.where("not intact").count() == 0
