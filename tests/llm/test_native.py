"""Exact duplicates and address rules on small made-up tables."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from flightlake.llm.exact_dedup import exact_duplicates
from flightlake.llm.url_filter import ALLOW, BLOCK, UNWANTED, address_rule, judge_urls


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies_differ_only_in_the_case_of_ascii_letters(spark):
    texts = ["Same", "same", "SAME", "same ", "ÉTÉ", "éTÉ", "Été", "", None, "x" * 100_000, "X" * 100_000, "İ", "K"]
    docs = list(enumerate(texts)) + [(50 + i, "hot") for i in range(200)] + [(None, "same"), (4, "ÉTÉ")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("keep_id", F.lit("mine"))
    found = exact_duplicates(frame.repartition(7)).collect()
    assert len(found) == len(docs)
    groups = {}
    for doc_id, text in docs:
        groups.setdefault(lowered(text), []).append(doc_id)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in found:
        own = by_digest[row.text_sha256]
        assert row.doc_id in own and row.group_size == len(own)
        assert row.keep_id == max(i for i in own if i is not None)
        assert row.kept == (row.doc_id == row.keep_id)
    assert exact_duplicates(frame.limit(0)).count() == 0


def test_longest_address_rule_decides_then_patterns(spark):
    rules = [address_rule(BLOCK, "net"), address_rule(ALLOW, "Example.net", "/en/"), address_rule(BLOCK, "example.net", "/en/ol"), *UNWANTED]
    cases = {
        "http://a.b.net/x?q=/en/": ("a.b.net", "/x", "net/", BLOCK),
        "https://WWW.Example.NET/en/new": ("www.example.net", "/en/new", "example.net/en/", ALLOW),
        "https://example.net/en/older#top": ("example.net", "/en/older", "example.net/en/ol", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://net.org/net/": ("net.org", "/net/", None, ALLOW),
        "http://casino-win.org/": ("casino-win.org", "/", None, BLOCK),
        "http://x.org/a://b.net/": ("x.org", "/a://b.net/", None, ALLOW),
        "no scheme.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(i, u) for i, u in enumerate(cases)] + [(0, "http://a.b.net/x?q=/en/")]
    pages = spark.createDataFrame(rows, "page_id int, url string").withColumn("rule", F.lit("mine"))
    found = judge_urls(pages, rules).collect()
    assert len(found) == len(rows)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, []).where("verdict = 'allow'").count() == len(rows)
