"""Licence notices in texts: phrases found by an Aho-Corasick automaton, identifier expressions evaluated.

A text is cut into words, so a notice is found whatever punctuation or line
breaks it carries.  Where the words of an identifier tag occur, the expression
behind the tag (``MIT OR GPL-2.0 WITH Classpath-exception-2.0``) is read by a
shunting-yard parser.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from martkit.llm.common import plain_words, text_udf

# Phrases that always count, wherever their words stand.
FIXED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Names and opening words of common licences; one inside a longer one doesn't count.
NOTICE_PHRASES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "apache license 2 0": "apache-2",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "cc0": "cc0",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

IDENTIFIER_TAG = "spdx license identifier"

# How much each family asks of those who reuse a text, from nothing (0) to a ban on common uses (1).
DUTIES = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "apache": 0.2, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gfdl": 0.6, "gpl": 0.7, "agpl": 0.8,
    "cc-by-nc": 1.0, "cc-by-nd": 1.0, "cc-by-nc-sa": 1.0, "cc-by-nc-nd": 1.0, "all-rights-reserved": 1.0,
}

FINDING = StructType([StructField("label", StringType()), StructField("rule", StringType()), StructField("word", LongType())])
SCAN = StructType([StructField("n_words", LongType()), StructField("findings", ArrayType(FINDING)), StructField("duty", DoubleType())])

_EXPRESSION = re.compile(r"spdx-license-identifier:([ \ta-z0-9.+()-]*)", re.I)
_TOKEN = re.compile(r"[()]|[a-z0-9.+-]+")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def license_label(identifier: str) -> str:
    """Short label of an identifier: its name and main version (``gpl-2`` for GPL-2.0-or-later)."""
    name = re.sub(r"(-only|-or-later|-clause|\+)+$", "", identifier.lower())
    name = re.sub(r"(\.[0-9]+)+$", "", name)
    return re.sub(r"-[0-9]+$", "", name) if name.startswith("cc-") else name


def duty_of(label: str) -> float:
    """The duty of a label's family; a licence nobody listed may ask for anything."""
    return DUTIES.get(label, DUTIES.get(re.sub(r"-[0-9]+$", "", label), 1.0))


def evaluate_expression(expression: str) -> tuple[list[str], float]:
    """Labels that a licence expression names, and its duty.

    ``or`` leaves the choice, so the lighter side counts; ``and`` binds to both,
    so the heavier does; ``with`` names an exception that halves the duty.  The
    expression ends where it can't go on; brackets and operators left open are
    dropped.  Without any licence the duty is 0.
    """
    labels: list[str] = []
    duties: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), duties.pop(), duties.pop()
        duties.append({"or": min(left, right), "and": max(left, right), "with": left / 2}[operator])

    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if operand_next and token == "(":
            operators.append(token)
        elif operand_next and token != ")" and token not in _PRECEDENCE:
            if not operators or operators[-1] != "with":
                labels.append(license_label(token))
            duties.append(duty_of(license_label(token)))
            operand_next = False
        elif not operand_next and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif not operand_next and token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                apply()
            operators.append(token)
            operand_next = True
        else:
            break
    if operand_next and operators and operators[-1] != "(":
        operators.pop()  # nothing follows the last operator
    while operators:
        if operators[-1] == "(" or len(duties) < 2:
            operators.pop()
        else:
            apply()
    return labels, duties[0] if duties else 0.0


@lru_cache(maxsize=8)
def _automaton(fixed: tuple[tuple[str, str], ...]) -> ahocorasick.Automaton:
    """All phrases between blanks, so that only whole words match."""
    rules: dict[str, list[tuple[str, str]]] = {f" {IDENTIFIER_TAG} ": [("", "tag")]}
    for phrases, rule in ((fixed, "phrase"), (NOTICE_PHRASES.items(), "notice")):
        for phrase, label in phrases:
            rules.setdefault(f" {phrase} ", []).append((label, rule))
    automaton = ahocorasick.Automaton()
    for phrase, meant in rules.items():
        key = phrase.encode().decode("latin-1")  # as the words of a text are read
        automaton.add_word(key, (len(key), meant))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, fixed: tuple[tuple[str, str], ...] = tuple(FIXED_PHRASES.items())) -> tuple[int, list[dict], float]:
    """Number of words, findings in text order, and the heaviest duty found; a missing text has none."""
    words = plain_words(text)
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    findings, notices, tag_word = [], [], None
    at = word = 0
    for end, (length, meant) in _automaton(fixed).iter(line):
        # Matches come by their end; count blanks from the last place looked at.
        start = end - length + 1
        word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        for label, rule in meant:
            if rule == "tag":
                tag_word = word if tag_word is None else tag_word
                continue
            found = {"label": label, "rule": rule, "word": word}
            if rule == "phrase":
                findings.append(found)
            while notices and notices[-1][0] >= start:
                notices.pop()
            if not notices or notices[-1][1] < end:
                notices.append((start, end, found))
    findings += [found for _, _, found in notices if found["rule"] == "notice"]
    duties = [duty_of(f["label"]) for f in findings]
    if tag_word is not None:
        for expression in _EXPRESSION.findall(text):
            labels, duty = evaluate_expression(expression)
            findings += [{"label": label, "rule": "expression", "word": tag_word} for label in labels]
            duties += [duty] if labels else []
    return len(words), sorted(findings, key=lambda f: f["word"]), max(duties, default=0.0)


def license_scan(text: str | Column, phrases: dict[str, str] = FIXED_PHRASES) -> Column:
    """Per text: ``n_words``, ``findings`` (label, rule, first word counted from 0) and ``duty`` from 0 to 1.

    ``phrases`` maps phrases of lower-case words to labels; each counts at every
    place where its words stand in a row.  The rule is ``phrase`` for these,
    ``notice`` for names and opening words of common licences, and
    ``expression`` for identifiers behind a tag (the word is that of the text's
    first tag).  Missing and empty texts have no words and no findings.
    """
    fixed = tuple(phrases.items())

    def scan(texts: list[str | None]) -> pa.Array:
        finding = pa.struct([("label", pa.string()), ("rule", pa.string()), ("word", pa.int64())])
        counts, findings, duties = zip(*(scan_text(t, fixed) for t in texts))
        columns = [pa.array(counts, pa.int64()), pa.array(findings, pa.list_(finding)), pa.array(duties, pa.float64())]
        return pa.StructArray.from_arrays(columns, SCAN.names)

    return text_udf(scan, SCAN)(text)


def _labels(findings: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(findings["label"])), ",")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document.

    The score is 0 for a text without any notice, otherwise from 0.5 (free to
    reuse) to 1 (common uses are forbidden).
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scanned = documents.select("doc_id", license_scan("text").alias("scan")).select(
        "doc_id", "scan.*", F.filter("scan.findings", lambda f: f["rule"] == "phrase").alias("fixed")
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("fixed").cast("bigint").alias("n_base"),
        F.array_min("fixed.word").alias("first_word"),
        F.array_max("fixed.word").alias("last_word"),
        _labels(F.col("fixed")).alias("base_labels"),
        _labels(F.col("findings")).alias("labels"),
        F.when(F.size("findings") > 0, 0.5 + F.col("duty") / 2).otherwise(0.0).alias("score"),
    )
