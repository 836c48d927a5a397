"""Ranked search equals scoring every document for every query in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from martkit.llm import lexical_search
from martkit.llm.lexical_search import ranked_search


def terms(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", low))


def scored(documents, items, k):
    counted = [(doc_id, terms(text)) for doc_id, text in documents if doc_id is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    found = []
    for item_id in sorted({i for i, _ in items if i is not None}):
        asked = sum((terms(t) for i, t in items if i == item_id), Counter())
        scores = []
        for doc_id, held in counted:
            damping = 25 + 75 * held.total() * n_docs // max(n_terms, 1)
            score = 0
            for term, times in asked.items():
                if held[term]:
                    df = sum(term in c for _, c in counted)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                    score += times * weight * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * damping))
            scores += [(-score, doc_id)] if score else []
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


def random_texts(n, seed=5):
    dice = random.Random(seed)
    words = ["The", "a", "ROW", "Größe", "été", "x1", "key_value", "zebra"] + [f"w{i}" for i in range(40)]
    return [" ".join(dice.choices(words, range(len(words), 0, -1), k=dice.choice([1, 5, 30, 400]))) for _ in range(n)]


@pytest.mark.parametrize("per_block, max_terms", [(8192, 1_000_000), (7, 1)])
def test_equals_plain_scoring(spark, monkeypatch, per_block, max_terms):
    monkeypatch.setattr(lexical_search, "DOCUMENTS_PER_BLOCK", per_block)
    monkeypatch.setattr(lexical_search, "MAX_TERMS_IN_TASKS", max_terms)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BUNDLE", 3)
    texts = random_texts(60)
    documents = [*enumerate(texts), (60, None), (61, ""), (62, "w1 " * 50_000), (7, texts[7]), (-5, texts[3]), (None, "zebra zebra")]
    items = [(1, "the zebra, the row!"), (2, None), (3, "nowhere"), (4, texts[3]), (None, "zebra"), (5, "Größe"), (5, "w30 w30"), *((i, "w39 a") for i in range(6, 12))]
    got = ranked_search(
        spark.createDataFrame([(d, t, "clash", 0) for d, t in documents], "doc_id bigint, text string, term string, block int"),
        spark.createDataFrame([(i, t, 1.0) for i, t in items], "item_id bigint, text string, score double"),
        k=6,
    )
    assert sorted(map(tuple, got.collect())) == scored(documents, items, 6)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search(documents.limit(0), items).collect() == []
    assert ranked_search(documents, items.limit(0)).collect() == []
    assert ranked_search(documents.limit(0), items.limit(0)).collect() == []
