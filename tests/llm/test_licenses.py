"""Licence notices in made-up texts: exact, edited, overlapping and absent."""

from __future__ import annotations

from flightlake.llm.licenses import TEMPLATES, find_licenses


def test_notices_are_found_with_their_place(spark):
    edited = TEMPLATES["BSD-2-Clause"].replace("source and binary", "source, object and binary").replace("following", "next")
    docs = [
        (1, "Some words first. Released under the MIT License. And more."),
        (2, f"Intro\n{TEMPLATES['Apache-2.0']}\nmiddle {edited} end"),
        (3, "LICENSED under cc-by-nc 4.0"),
        (4, "The licence of this driver is under the sofa, released by nobody."),
        (5, None),
        (6, ""),
        (7, "word " * 30_000 + TEMPLATES["GPL-3.0"]),
    ]
    frame = spark.createDataFrame([*docs, docs[0]], "doc_id int, text string")
    found = find_licenses(frame).orderBy("doc_id", "start_word").collect()
    named = [(r.doc_id, r.license) for r in found]
    assert named == [
        (1, "MIT notice"),
        (1, "MIT notice"),
        (2, "Apache-2.0"),
        (2, "BSD-2-Clause"),
        (3, "CC-BY-NC-4.0 notice"),
        (7, "GPL-3.0"),
    ]
    first, _, apache, bsd, _, late = found
    assert (first.passage, first.coverage, first.start_word) == ("Released under the MIT License", 1.0, 3)
    assert apache.coverage == 1.0 and 0.85 <= bsd.coverage < 1.0
    assert bsd.passage.startswith("Redistribution and use") and late.start_word == 30_000
    assert find_licenses(frame.limit(0)).count() == 0


def test_reserved_rights_are_found_wherever_they_stand(spark):
    docs = [(i, f"{'before ' * i}some{i} words{i}.\nAll rights reserved.\nAnd{i} more{i} follow{i}.") for i in range(30)]
    found = find_licenses(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license, r.passage) for r in found) == [
        (i, "All rights reserved", "All rights reserved") for i in range(30)
    ]


def test_whole_licences_and_their_parts(spark):
    mit, two, three = (TEMPLATES[name] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    docs = [
        (1, f"Copyright by nobody {mit} End"),
        (2, mit[: mit.index(", and to permit")]),
        (3, mit[mit.index("THE SOFTWARE IS PROVIDED") :]),
        (4, two),
        (5, three),
        (6, two[: two.index(": 1.")]),
        (7, "Released under the MIT License. Released under the MIT License."),
    ]
    found = find_licenses(spark.createDataFrame(docs, "doc_id int, text string")).orderBy("doc_id", "start_word").collect()
    assert [(r.doc_id, r.license, r.coverage == 1.0) for r in found] == [
        (1, "MIT", True),
        (2, "MIT", False),
        (3, "MIT", False),
        (4, "BSD-2-Clause", True),
        (5, "BSD-3-Clause", True),
        (6, "BSD-2-Clause or BSD-3-Clause", False),
        (7, "MIT notice", True),
        (7, "MIT notice", True),
    ]
    assert found[0].passage.endswith("OTHER DEALINGS IN THE SOFTWARE")


def test_texts_with_thousands_of_notices(spark):
    text = " ".join(f"file{i} Released under the MIT License. by{i}" for i in range(8000))
    found = find_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert len(found) == 8000 and {r.license for r in found} == {"MIT notice"}
