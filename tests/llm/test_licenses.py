"""Licence notices: phrases against a plain search for words, and expressions against their meaning."""

import re

import pytest

from martkit.llm.licenses import FIXED_PHRASES, evaluate_expression, license_scan

# Made-up texts with notices in odd places.
TEXTS = [
    None,
    "",
    " \n\t",
    "Released under the MIT License.",
    "UNDER_THE MIT\n\nLicense; under the mit license under the mit license",
    "Apache License, Version 2.0 and cc-by-nc/cc by nc",
    "cc by ncé, under the mit licenses, apache license version 20",
    "é" * 3000 + " x" * 100_000 + " CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3",
    "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause, the rest is prose",
]


def places(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    phrases = {tuple(p.split()): label for p, label in FIXED_PHRASES.items()}
    return len(words), sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(p)]) == p)


def test_fixed_phrases_equal_plain_search(spark):
    scans = [r.s for r in spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string").orderBy("i").select(license_scan("text").alias("s")).collect()]
    for text, scan in zip(TEXTS, scans):
        assert (scan.n_words, sorted((f.word, f.label) for f in scan.findings if f.rule == "phrase")) == places(text)
    assert [(f.label, f.rule, f.word) for f in scans[8].findings] == [("gpl", "notice", 6)]
    assert {f.label for f in scans[9].findings} == {"mit", "gpl-2", "bsd-3"} and scans[9].duty == 0.1
    assert {f.label for f in scans[5].findings} == {"apache-2", "cc-by-nc"}  # shorter names inside don't count


def test_own_phrases(spark):
    texts = spark.createDataFrame([("Nur für Übungen!",)], "text string")
    scan = texts.select(license_scan("text", {"für Übungen": "practice"})).first()[0]
    assert [f.label for f in scan.findings] == ["practice"]


@pytest.mark.parametrize(
    "expression, labels, duty",
    [
        ("MIT", ["mit"], 0.1),
        ("MIT OR GPL-2.0-or-later AND CC-BY-NC-4.0", ["mit", "gpl-2", "cc-by-nc"], 0.1),
        ("(MIT OR GPL-2.0+) AND CC-BY-NC-4.0", ["mit", "gpl-2", "cc-by-nc"], 1.0),
        ("GPL-3.0 WITH Classpath-exception-2.0 OR AGPL-3.0-only", ["gpl-3", "agpl-3"], 0.35),
        ("((Apache-2.0", ["apache-2"], 0.2),
        ("MIT AND", ["mit"], 0.1),
        ("MIT ) GPL-2.0", ["mit"], 0.1),
        ("MIT and more words", ["mit", "more"], 1.0),
        ("AND MIT", [], 0.0),
        ("GPL-2.0 WITH", ["gpl-2"], 0.7),
        ("", [], 0.0),
    ],
)
def test_expressions(expression, labels, duty):
    assert evaluate_expression(expression) == (labels, pytest.approx(duty))


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(license_scan("text")).collect() == []
