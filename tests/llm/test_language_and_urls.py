"""Language identification by held-out accuracy; URL verdicts by rules and templates."""

from __future__ import annotations

import os

from tidewell.llm import jobs, language, urls


def test_held_out_languages(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang")
    found = jobs.document_languages(spark, sf_small)
    judged = found.where("held_out").join(docs, "doc_id").toPandas()
    assert len(judged) > 150 and (judged.lang_pred == judged.lang).mean() > 0.98
    assert found.where("score between 0 and 1").count() == docs.count()


def test_texts_without_letters_or_known_languages(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"),
            (4, "", "en"), (5, "12 !?", None), (6, "the mat", None), (6, "ж", None), (None, "die Katze", None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, score double")
    found = sorted((r.doc_id or 0, r.lang_pred) for r in language.identify_languages(docs).collect())
    assert found == [(0, "de"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (6, "en")]
    unknown = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r.lang_pred for r in language.identify_languages(unknown).collect()} == {"und"}
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_short_words_and_texts_like_none(spark):
    rows = [(1, "the cat and the dog", "en"), (1, "on the mat", "en"), (2, "der Hund und die Katze", "de")]
    asked = [(3, "the"), (4, "der"), (5, "Und"), (6, "x"), (7, "жук")]
    docs = spark.createDataFrame([*rows, *((i, text, None) for i, text in asked)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs).where("doc_id > 2").collect()}
    assert found == {3: "en", 4: "de", 5: "de", 6: "de", 7: "de"}


def test_a_repeated_id_does_not_enlarge_the_sample(spark):
    # Of a thousand texts with one id, five are learned from: at most five can be told from the rest.
    docs = spark.range(1000).selectExpr("1L as doc_id", "repeat(sha2(cast(id as string), 256), 2) as text", "'a' as lang")
    filters = language.learn_filters(docs, sample_texts=5)
    texts = [r.text for r in docs.collect()]
    assert sum(filters.shares(t.encode())[0] > 0.9 for t in texts) == 5


def test_many_languages_use_several_mask_columns():
    texts = [f"{chr(97 + i // 9)}{chr(107 + i % 9)}" * 20 for i in range(70)]
    filters = language.Filters([f"l{i}" for i in range(70)],
                               [language.grams(language.np.frombuffer(t.encode(), "u1")) for t in texts])
    assert all(filters.shares(t.encode()).argmax() == i for i, t in enumerate(texts))


RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "bad.example/x/"))


def test_rules_hosts_and_paths(spark):
    rows = ["http://A.NET/p?q", "https://www.Example.net/en/1#t", "http://anet/", "http://x.net", None, "no scheme",
            "ftp://u@h.org:80/É/a?b://c", "://", "http://example.net/EN/1"]
    pages = spark.createDataFrame(list(enumerate(rows)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, RULES).collect()}
    assert found == {
        0: ("a.net", "/p", "net/", "block"), 1: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("anet", "/", None, "allow"), 3: ("x.net", "", None, "allow"), 4: ("", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("u@h.org:80", "/É/a", None, "allow"), 7: ("", "", None, "allow"),
        8: ("example.net", "/EN/1", "net/", "block")}
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_are_rejected_by_their_labels(spark):
    rows = [(i, f"http://h.org/spam/{i}", 1 if i < 20 else None) for i in range(40)]
    rows += [(100 + i, f"http://h.org/news/{i}", 0 if i < 20 else None) for i in range(40)]
    rows += [(200 + i, f"http://h.org/tag/{chr(97 + i)}{chr(98 + i)}", 1) for i in range(24)]
    rows += [(300, "http://h.org/tag/unseen", None), (301, "http://other.org/spam/1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host int")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, (), bad_col="host").collect()}
    assert found[30] == "block" and found[130] == "allow"
    assert found[300] == "block" and found[301] == "allow"


def test_labels_speak_for_branches_that_are_alike(spark):
    """Unlabelled branches take the verdict of what they merge with, at any depth."""
    deep = "a/b/c/d/e"
    rows = [(i, f"http://shop.org/{deep}/casino/{i}", 1) for i in range(60)]
    rows += [(100 + i, f"http://shop.org/{deep}/poker/{i}", None) for i in range(20)]
    rows += [(200 + i, f"http://shop.org/{deep}/help/{name}", None) for i, name in enumerate(("faq", "terms") * 10)]
    rows += [(300 + i, f"http://shop.org/{deep}/prices/{i}", 0) for i in range(60)]
    pages = spark.createDataFrame([(i, u, b) for i, u, b in rows if i < 300], "page_id long, url string, bad int")
    found = {r.page_id: (r.verdict, r.template) for r in urls.judge_urls(pages, (), bad_col="bad").collect()}
    assert {v for i, v in found.items() if i < 200} == {("block", f"/{deep}/~/*")}
    assert {v[0] for i, v in found.items() if i >= 200} == {"allow"}
    # Branches whose labels differ stay apart, however alike their pages are.
    pages = spark.createDataFrame([r for r in rows if not 100 <= r[0] < 300], "page_id long, url string, bad int")
    found = {r.page_id: r.verdict for r in urls.judge_urls(pages, (), bad_col="bad").collect()}
    assert {v for i, v in found.items() if i < 60} == {"block"} and {v for i, v in found.items() if i >= 300} == {"allow"}
