import re

import pytest
from corpus_rows import corpus, documents, save_tables
from rewardflow.llm.licenses import document_licenses, parse_expression, scan_licenses


@pytest.mark.parametrize(
    "text, expected",
    [
        ("MIT", (["mit"], False)),
        ("MIT OR Apache-2.0", (["apache-2.0", "mit"], True)),
        ("GPL-2.0-only WITH Classpath-exception-2.0 AND (MIT OR BSD-3-Clause)", (["bsd-3-clause", "gpl-2.0-only", "mit"], True)),
        ("(MIT AND ISC) is used here", (["isc", "mit"], False)),
        ("MIT AND", None),
        ("(MIT", None),
        ("OR MIT", None),
        ("", None),
        ("see the LICENSE file", None),
        ("tag is required", None),
        (")", None),
        ("GPL-2.0+ OR LicenseRef-Own", (["gpl-2.0+", "licenseref-own"], True)),
    ],
)
def test_expressions(text, expected):
    assert parse_expression(text) == expected


def test_names_equal_a_word_by_word_search(spark, tmp_path):
    notes = ["Released under the MIT License.", "general public-license\nGENERAL Public license mit license mit license", "the Apache License apache license", "permit license"]
    rows = corpus() + [(1000 + i, f"x {t} y", None, None, None) for i, t in enumerate(notes)]
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = {}
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        hits = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i : i + len(p)]) == p]
        at = [i for i, _ in hits]
        expected[r[0]] = (len(words), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits})))
    out = document_licenses(spark, save_tables(spark, tmp_path / "t", rows)).collect()
    assert len(out) == len(rows) and {r[0]: tuple(r[1:6]) for r in out} == expected
    assert all((r["score"] > 0) == bool(r["labels"]) and 0 <= r["score"] <= 1 for r in out)


def test_tags_are_found_in_place(spark):
    text = "# SPDX-License-Identifier: MIT OR GPL-2.0-only\nrest mit license"
    row = scan_licenses(documents(spark, [(1, text, None, None, None)])).first()
    found = row["expressions"][0]
    assert (text[found["start"] :].startswith("MIT OR"), found["labels"], found["choice"], row["score"]) == (True, ["gpl-2.0-only", "mit"], True, 1.0)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_one_licence_has_one_label_and_prose_has_none(spark, tmp_path):
    texts = {
        "SPDX-License-Identifier: see the LICENSE file": "",
        "the SPDX-License-Identifier: tag is required": "",
        "SPDX-License-Identifier: Apache-2.0\nLicensed under the Apache License, Version 2.0": "apache",
        "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
    }
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    out = document_licenses(spark, save_tables(spark, tmp_path / "t", rows)).collect()
    assert {r["doc_id"]: r["labels"] for r in out} == dict(enumerate(texts.values()))
