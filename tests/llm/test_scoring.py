"""Toxicity, secrets and URL verdicts against held-out rows and plain restatements."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tideway.llm import secret_scan, toxicity, url_filter

# Words, credentials and addresses below are made up for these tests.
USUAL = "river stone window garden letter paper morning table wind corner bridge story signal".split()
RUDE = ["grobnik", "vilpest", "zornak"]


def _sentence(rng, toxic):
    words = rng.choices(USUAL, k=60)
    for at in rng.sample(range(60), 4 if toxic else 0):
        words[at] = rng.choice(RUDE)
    return " ".join(words)


def test_toxicity_holds_on_unseen_rows(spark):
    rng = random.Random(1)
    rows = [(n, _sentence(rng, n % 4 == 0), int(n % 4 == 0), "kept") for n in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, toxicity string")
    model = toxicity.fit_toxicity(df.filter("doc_id < 300").drop("toxicity"))
    more = spark.createDataFrame([(900, None, 0, ""), (901, "", 0, ""), (902, "river " * 300_000 + "grobnik vilpest", 1, "")], df.schema)
    scores = {r.doc_id: (r.toxicity, r.toxic) for r in toxicity.score_toxicity(df.unionByName(more), model).collect()}
    held = [scores[n] for n in range(300, 400)]
    assert sum((s >= 0.5) == bool(t) for s, t in held) >= 98
    assert scores[900][0] == scores[901][0] < 0.5


def test_toxicity_without_both_labels_scores_nothing(spark):
    df = spark.createDataFrame([(1, "river", 0)], "doc_id long, text string, toxic int")
    assert toxicity.score_toxicity(df, toxicity.fit_toxicity(df)).first().toxicity == 0
    assert toxicity.score_toxicity(df.limit(0), toxicity.fit_toxicity(df.limit(0))).count() == 0


def _spans(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate(secret_scan.PATTERNS):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_base_secrets_match_a_plain_scan(spark):
    key = "AKIA" + "B7" * 8
    texts = [None, "", "token = 'abcdefgh12' ü password:short secret=secret: longenough1", key + " " + "0f" * 20 + key,
             "é𝄞 Api_Key=\"A/b+c_d.e-f\" " * 3, "deadbeef" * 4 + "g", "AKIA", "token: secret: abcdefghij",
             "PASSWD=" + "0a" * 30, "x" * 50_000 + " token=12345678", "api-key=abcdefghijk apikey : abcdefghijk"]
    df = spark.createDataFrame([(n, t, "mine") for n, t in enumerate(texts)], "doc_id long, text string, secrets string")
    got = secret_scan.scan_secrets(df, [0] * secret_scan._SPAN**2)
    for r in got.collect():
        assert [(s.kind, s.start, s.end) for s in r.secrets] == _spans(texts[r.doc_id] or ""), r.doc_id


def test_models_tell_random_strings_from_names(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(n, " ".join("".join(rng.choices(USUAL, k=2)) for _ in range(50))) for n in range(200)],
                                 "doc_id long, text string")
    model = secret_scan.train_markov(secret_scan.markov_samples(docs))
    code = "q7Zk0PvX2mLw9TbR4sYc8NdE"
    rows = spark.createDataFrame([(1, f"use {code} here"), (2, "gardenwindowletterbridge stonemorningpapersignal")], docs.schema)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.scan_secrets(rows, model).collect()}
    assert got == {1: [("random", 4, 4 + len(code))], 2: []}
    assert secret_scan.scan_secrets(rows.limit(0), model).count() == 0


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/")]


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net", "example.net", "", None, None),
    ("x://example.net/e://b/", "example.net", "/e://b/", "net/", "block"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None, None),
    ("http://www.example.com/de/", "www.example.com", "/de/", "example.com/de/", "block"),
    ("example.net/en/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None)])
def test_hosts_paths_and_rules(spark, url, host, path, rule, verdict):
    df = spark.createDataFrame([(url,)], "url string")
    found = url_filter.match_rule(url_filter.url_host("url"), url_filter.url_path("url"), RULES)
    row = df.select(url_filter.url_host("url").alias("h"), url_filter.url_path("url").alias("p"), found.alias("r")).first()
    assert (row.h, row.p, row.r and row.r.rule, row.r and row.r.verdict) == (host, path, rule, verdict)


def test_bad_branch_is_blocked_and_numbers_become_wildcards(spark):
    pages = [(n, f"http://shop.test/{'spam' if n % 2 else 'news'}/{n}", "x") for n in range(400)] + [(900, None, "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, host string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(0, 200)], "page_id long, bad int")
    got = {r.page_id: r for r in url_filter.judge_urls(df, labels).collect()}
    assert len(got) == 401 and got[301].template == "/spam/*" and got[300].template == "/news/*"
    assert {got[n].verdict for n in range(201, 400, 2)} == {"block"} and {got[n].verdict for n in range(200, 400, 2)} == {"allow"}
    assert url_filter.judge_urls(df.limit(0), labels.limit(0)).count() == 0
    assert url_filter.judge_urls(df, labels.filter(F.lit(False))).filter("verdict = 'block'").count() == 0


def test_a_small_bad_section_is_blocked_on_a_large_host(spark):
    """90 of 10,000 pages are bad; only the sixth segment tells them apart."""
    rows = [(i, f"https://big.example/a/b/c/d/e/{'bad' if i < 90 else f'good{i % 50}'}/{i}", int(i < 90)) for i in range(10_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, bad int")
    blocked = url_filter.judge_urls(df.drop("bad"), df.select("page_id", "bad")).filter("verdict = 'block'")
    assert sorted(r.page_id for r in blocked.select("page_id").collect()) == list(range(90))


def test_many_secrets_in_one_text_are_found_in_linear_time(spark):
    import re
    import time

    def text(n):
        return " ".join(f"{i} " + "0123456789abcdef" * (2 + i % 3) for i in range(n))

    took = {}
    for n in (1, 127, 128, 129, 10_000, 20_000):
        df = spark.createDataFrame([(n, text(n))], "doc_id int, text string")
        start = time.time()
        spans = df.select(secret_scan.find_spans(F.col("text"), "hex", "[0-9a-f]+", 0, 32)).first()[0]
        took[n] = time.time() - start
        assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("[0-9a-f]+", text(n)) if len(m[0]) >= 32]
    assert took[20_000] < 3 * took[10_000] + 1
