"""Personal data against plain patterns; all names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from flightlake.llm.personal_data import disclosing_terms, find_personal_data, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain(text, kind):
    return [(m.start(), m.end(), m[0]) for m in re.finditer(PLAIN[kind], text or "") if valid(kind, m[0])]


def check(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("email", F.lit("mine"))
    found = find_personal_data(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        for kind in PLAIN:
            assert [tuple(m) for m in row[kind]] == plain(texts[row.doc_id], kind), (kind, texts[row.doc_id][:200])
    return found


def test_same_places_as_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "x@y.z", "_", "%", ".", "..", "-", " ", "  ", "1", "25", "255", "256", "007", "+", "+1", "(", ")", "🙂", "é", "\n", "4111 1111 1111 1111", "1.2.3.4"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "a@b.c@d.e", "0000000000001.2.3.4", "1.2.3.4.5.6.7.8.9", "+1 (017) 555-7713.", "4111-1111-1111-1111 0"]
    found = check(spark, texts)
    assert sum(len(r.card) for r in found) > 20 and sum(len(r.email) for r in found) > 100


def test_very_long_texts(spark):
    # The plain patterns would take hours here.
    cases = {
        "a" * 2_000_000: (0, 0, 0, 0),
        "a@b" + ".c" * 300_000: (1, 0, 0, 0),
        "1" * 1_000_000: (0, 0, 0, 0),
        "1 " * 500_000: (0, 0, 0, 0),
        "+1" + "(" * 500_000: (0, 0, 0, 0),
        "x@y.zz é " * 20_000: (20_000, 0, 0, 0),
        "1." * 300_000: (0, 75_000, 0, 0),
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    expected = list(cases.values())
    for row in find_personal_data(docs).collect():
        assert tuple(len(row[kind]) for kind in PLAIN) == expected[row.doc_id]
        assert all(m.start == 9 * i for i, m in enumerate(row.email))
        assert all(m.start == 8 * i for i, m in enumerate(row.ip))


@pytest.fixture(scope="module")
def letters(spark):
    """Three values in ever new surroundings; ``quillorba`` stands beside one of them only."""
    rng = random.Random(1)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4)) for _ in range(150)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    texts = [f"{prose(90)} Quillorba {prose(3)} ann.lee@mail.test {prose(90)}" for _ in range(12)]
    texts += [f"{prose(90)} write to {who} {prose(90)}" for who in ("bo@mail.test", "+1 (017) 555-7713") for _ in range(12)]
    texts += [f"{prose(150)} write {prose(50)}" for _ in range(60)]
    texts += [f"{prose(60)} QUILLORBA, {prose(60)}", "quillorban and xquillorba"]
    # One passage copied often, with a word of its own: no evidence.
    passage = prose(80)
    texts += [f"{passage} Zanthropy cy@mail.test {passage}"] * 20
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts


def test_words_that_only_stand_near_one_value_disclose_it(letters):
    docs, texts = letters
    terms = disclosing_terms(docs).collect()
    assert [(t.term, t.general) for t in terms] == [("quillorba", "Q.")]
    assert terms[0].information - 1 <= terms[0].disclosed <= terms[0].information
    for row in find_personal_data(docs).collect():
        expected = [m.span() for m in re.finditer(r"(?i)\bquillorba\b", texts[row.doc_id])]
        assert [(m.start, m.end) for m in row.term] == expected


def test_sanitised_texts(letters):
    docs, texts = letters
    clean = {r.doc_id: r.text for r in sanitised(docs).collect()}
    for i, text in enumerate(texts):
        expected = re.sub(r"[a-z.]+@mail\.test", "<email>", text).replace("+1 (017) 555-7713", "<phone>")
        assert clean[i] == re.sub(r"(?i)\bquillorba\b", "Q.", expected)


def test_no_rows_and_null_texts(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "call +1 (017) 555-7713 now")], "doc_id long, text string")
    assert [r.text for r in sanitised(docs).orderBy("text").collect()] == [None, "", "call <phone> now"]
    assert find_personal_data(docs.limit(0)).count() == 0
    assert find_personal_data(docs).count() == 3
