"""Held-out accuracy of language identification, and the weight of each kind of evidence."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flightlake.llm.languages import declared_language, fit_text_model, identify_languages, page_text

WORDS = {
    "en": "the of and to in that was with for his are this have from they which their would there".split(),
    "de": "der die und den von das mit sich des auf für ist nicht eine auch werden nach wird über".split(),
    "fr": "le de la et les des est dans une que qui par pour sur avec plus son cette être ses été".split(),
}


def made_up(language, n, rng):
    return " ".join(rng.choice(WORDS[language]) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(lang, made_up(lang, 40, rng)) for lang in WORDS for _ in range(30)]
    return fit_text_model(spark.createDataFrame(rows, "lang string, text string"), list(WORDS))


def test_held_out_accuracy(spark, model):
    rng = random.Random(2)
    rows = [(i, lang, made_up(lang, 8, rng)) for i in range(100) for lang in WORDS]
    found = identify_languages(spark.createDataFrame(rows, "doc_id int, truth string, text string"), model)
    right = found.where("language = truth and accepted").count()
    assert right >= 0.98 * len(rows)


def test_texts_in_other_languages_are_not_accepted(spark, model):
    rng = random.Random(5)
    others = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах",
        "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
        "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti",
    ]
    rows = [("other", declared, text) for text in others for declared in ("ru", "en", None)]
    rows += [("known", None, made_up(lang, n, rng)) for lang in WORDS for n in (1, 5, 30, 300)]
    rows += [("known", None, " ".join(made_up(lang, 40, rng) for lang in WORDS)), ("known", "en", "the 4407620926593142")]
    found = identify_languages(spark.createDataFrame(rows, "kind string, declared string, text string"), model)
    assert found.where("kind = 'other' and (accepted or language is not null)").count() == 0
    assert found.where("kind = 'known' and not accepted").count() == 0


def test_host_and_markup_decide_unclear_texts(spark, model):
    rng = random.Random(3)
    rows = [("fr.example", "example", "fr", made_up("fr", 30, rng)) for _ in range(20)]
    rows += [("en.example", "example", "en", made_up("en", 30, rng)) for _ in range(20)]
    rows += [("fr.example", "example", None, "xyz"), ("new.example", "example", "fr", "xyz")]
    rows += [("fr.example", "example", "fr", None), (None, None, None, ""), (None, None, "en", "?!")]
    texts = spark.createDataFrame(rows, "host string, domain string, declared string, text string")
    found = identify_languages(texts.withColumn("language", F.lit("old")), model)
    assert found.columns == ["host", "domain", "declared", "language", "probability", "accepted"]
    assert found.count() == len(rows)
    silent = found.where("language is null").collect()
    assert len(silent) == 3 and not any(r.accepted for r in silent)
    assert found.where("host = 'new.example'").first().language == "fr"
    assert found.where("host = 'fr.example' and declared is null").first().language == "fr"
    assert identify_languages(texts.limit(0), model).count() == 0


def test_one_letter_is_a_text(spark, model):
    rng = random.Random(6)
    rows = [(made_up(lang, 30, rng), lang) for lang in WORDS for _ in range(20)]
    rows += [("A.", "en"), ("a", "fr"), ("é", "fr"), ("I", "de"), (".", "en"), ("", None)]
    texts = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, text string, declared string")
    found = {r.doc_id - 60: (r.language, r.accepted) for r in identify_languages(texts, model).where("doc_id >= 60").collect()}
    assert [found[i] for i in range(4)] == [("en", True), ("fr", True), ("fr", True), ("de", True)]
    assert found[4] == found[5] == (None, False)


def test_markup(spark):
    html = '<!DOCTYPE html><HTML dir=ltr lang="DE-at"><style>p{}</style><p>Der&nbsp;<b>Text</b><!-- no --></p>'
    row = spark.createDataFrame([(html,), ("plain",), (None,)], "html string").select(
        declared_language(F.col("html")).alias("lang"), page_text(F.col("html")).alias("text")
    )
    (lang, text), (none, plain), (_, null) = row.collect()
    assert (lang, text.split(), none, plain, null) == ("de", ["Der", "Text"], None, "plain", None)
