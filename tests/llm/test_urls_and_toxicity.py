"""URL rules against a plain search of all rules; toxicity by held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from anomalog.llm import toxicity, url_filter
from anomalog.llm.queries import SITE_RULES, toxicity_scores, url_verdicts


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    before = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:before]
    fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    rule = max(fits, key=lambda r: (len(r), r.index("/")), default=None)
    return host, path, rule, rules[rule] if rule else "allow"


URLS = [
    None, "", "no scheme/org/", "http://", "http://org/", "https://A.Example.ORG/es/x?y#z", "http://example.org/es", "http://example.org/en/123",
    "http://example.org?x=/es/", "http://badexample.org/es/", "http://x.com/de/#a", "http://x.com/fr/://net/", "http://x.com:80/de/", "http://é.com/de/é\n?",
    "http://a..org./", "http://example.org/" + "long/" * 5000, "http://" + "a." * 300 + "com/de/",
]


def test_every_url_gets_the_longest_rule(spark):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(URLS)], "page_id long, url string, host string, rule int")
    rows = url_filter.judge_urls(pages, SITE_RULES).collect()
    assert {r.page_id: tuple(r[1:]) for r in rows} == {i: plain_verdict(u, SITE_RULES) for i, u in enumerate(URLS)}
    assert url_filter.judge_urls(pages.limit(0), SITE_RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, {}).collect()} == {"allow"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_urls_of_a_whole_table(spark, name):
    source = {r.page_id: r.url for r in spark.read.parquet(f"{tables(name)}/pages.parquet").select("page_id", "url").collect()}
    assert {r.page_id: tuple(r[1:5]) for r in url_verdicts(spark, tables(name)).collect()} == {p: plain_verdict(u, SITE_RULES) for p, u in source.items()}


def test_stored_text_settles_equal_hashes(tmp_path):
    same = lambda text: len(text) % 3
    rules = {f"site{i}.org/{'p' * (i % 4)}": "block" if i % 2 else "allow" for i in range(200)}
    url_filter.write_rules(rules, str(tmp_path / "rules"), same)
    index = url_filter.UrlRules(str(tmp_path / "rules"), same)
    hosts = [f"www.site{i}.org" for i in range(0, 220, 3)]
    found, verdicts = index.judge(hosts, ["/ppp"] * len(hosts))
    assert list(zip(found, verdicts)) == [plain_verdict(f"http://{h}/ppp", rules)[2:] for h in hosts]


def test_toxicity_on_held_out_documents(spark):
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet")
    scored = toxicity_scores(spark, tables("sf0.1"))
    assert scored.count() == spark.read.parquet(f"{tables('sf0.1')}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    flagged = [r for r in rows if r.predicted]
    assert sum(r.toxic for r in flagged) >= 0.8 * len(flagged)
    # Many toxic labels stand on texts with little toxic wording.
    assert len(flagged) >= 0.5 * sum(r.toxic for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)
    languages = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables('sf0.1')}/documents.parquet").select("doc_id", "lang").collect()}
    for language in ("de", "en", "es", "fr"):
        toxic = [r.predicted for r in rows if r.toxic and languages[r.doc_id] == language]
        assert sum(toxic) >= 0.8 * len(toxic), language


def test_toxicity_of_odd_rows(spark):
    # Invented texts: "grumbler" and "blockhead" stand for toxic wording.
    names = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(60)]
    plain = [f"the weather in {n}town was mild and {n}people walked along" for n in names]
    rude = [f"what {n}ish grumbler and {n}ous blockhead" for n in names]
    texts = [*plain, *rude, None, "", "!!! ???", "You BLOCKHEAD, you", "mild weather " * 5000, "mild weather " * 5000 + "grumbler"]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*((i, int(i >= 60)) for i in range(120)), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    kept = {r.doc_id for r in toxicity.without_toxic(docs, model).collect()}
    assert kept == {*range(60), 120, 121, 122, 124}
    assert toxicity.score(docs.limit(0), model).count() == 0
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert toxicity.score(docs, unlabelled).select(F.countDistinct("score")).first()[0] == 1
