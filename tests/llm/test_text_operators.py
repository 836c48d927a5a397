"""Corpus operators against brute-force versions, exact round trips and held-out labels; all texts are made up."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martkit.llm import byte_bpe, html_text, language_id, neighbours, packing, personal_data, quality_classifier
from martkit.llm import quality_rules, repeated_passages, simhash

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, anchor string, key string, _bad int"


def prose(seed: int, n: int = 120) -> str:
    words = np.random.default_rng(seed).choice([a + b for a in "bdfgklmnprst" for b in ("an", "er", "ist", "ou")], n)
    return " ".join(words.tolist())


LONG = "z" * 30_000 + " " + " ".join(str(i) for i in range(20_000))
TEXTS = [None, "", " \n ", "one", prose(1), prose(1), prose(1) + " end", "été 東京 " + prose(2), LONG, "a" * 999, prose(3) + prose(1)]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, very long and repeated texts, a repeated and a null doc_id, and columns whose names operators use inside."""
    rows = [(i, text, "en", "s", 0, "x", "y", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, prose(4), None, None, None, None, None, None)], SCHEMA)


def stars(values: list[int], near) -> list[int]:
    """Smallest index that each item reaches over links, by brute force."""
    group = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            group[i] = min(group[j] for j, b in enumerate(values) if near(a, b))
    return group


def test_near_fingerprints_finds_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 20, dtype=np.int64)
    flips = [int(v) ^ sum(1 << int(b) for b in rng.choice(63, k, replace=False)) for v in base for k in range(1, 7)]
    values = sorted({*base.tolist(), *flips})
    found = {(r.u, r.v) for r in simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long")).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4}


def test_near_fingerprints_never_broadcasts_its_many_keys(spark, tmp_path):
    """However small the file of fingerprints, the driver must not collect the 34 rows that each becomes."""
    path = str(tmp_path / "fingerprints")
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(path)
    plan = simhash.near_fingerprints(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_simhash_dedup_keeps_one_of_each_group(spark, docs):
    kept = simhash.simhash_dedup(docs).collect()
    prints = [simhash.fingerprint(text) for text in [*TEXTS, prose(4)]]
    groups = stars(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(kept) == len(set(groups))
    assert simhash.simhash_dedup(docs.limit(0)).schema.names == docs.columns


def test_simhash_dedup_keeps_different_texts_whose_ids_are_missing_or_equal(spark):
    rows = [(None, prose(20)), (None, prose(21)), (7, prose(22)), (7, prose(23)), (None, prose(20)), (7, prose(22))]
    kept = simhash.simhash_dedup(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(row.text for row in kept.collect()) == sorted(prose(i) for i in range(20, 24))


def test_quality_rules(spark, docs):
    words = b"a b c d e x a b c d e y".split()
    assert quality_rules.repeated_window_words(words) == 10
    assert quality_rules.measure("a#\nb b\n\nb b\n ") == (5, 6, 1, 1, 0)
    kept = quality_rules.quality_rules(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {4, 5, 6, 7, 8, 10, None}
    assert quality_rules.quality_rules(docs.limit(0)).count() == 0


def test_host_that_nearly_always_fails_is_rejected(spark):
    rows = [(i, "short" if i % 50 else prose(i), "bad") for i in range(500)] + [(i, prose(i), "good") for i in range(500, 560)]
    kept = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {row.source for row in kept.collect()} == {"good"} and kept.count() == 60


def test_repeated_passages_match_brute_force(spark, docs):
    length = 64
    texts = [row.text or "" for row in docs.collect()]
    data = [text.encode() for text in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    expected = []
    for d in data:
        covered = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                covered[i : i + length] = True
        expected.append(np.frombuffer(d, np.uint8)[~covered].tobytes())
    cut = repeated_passages.remove_repeated_passages(docs, length=length)
    assert sorted(bytes(row.kept) for row in cut.collect()) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_strings_listed_one_by_one_give_the_same_result(spark, docs, monkeypatch):
    expected = sorted(bytes(r.kept) for r in repeated_passages.remove_repeated_passages(docs, length=64).collect())
    monkeypatch.setattr(repeated_passages, "RUNS_TOGETHER", 1)
    assert sorted(bytes(r.kept) for r in repeated_passages.remove_repeated_passages(docs, length=64).collect()) == expected


def test_byte_bpe_equals_tiktoken_and_decodes(spark, docs):
    path = os.path.join(TOKENIZER_DIR, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    known = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in docs.select("text", byte_bpe.byte_bpe("text", path).alias("bpe")).collect():
        assert np.frombuffer(row.bpe.ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert bytes(row.bpe.decoded) == (row.text or "").encode()


def test_packing_places_every_id_once(spark, docs):
    path = os.path.join(TOKENIZER_DIR, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.where("doc_id <> 4"), path).collect()
    for doc_id, text in enumerate(TEXTS):
        if doc_id != 4:
            own = sorted((p.start, p.length, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
            assert np.frombuffer(b"".join(p[2] for p in own), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            assert [p[0] for p in own] == np.cumsum([0, *(p[1] for p in own)])[:-1].tolist()
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length, p.window) for p in pieces if p.sequence_id == sequence)
        assert [p[0] for p in own] == np.cumsum([0, *(p[1] for p in own)])[:-1].tolist()
        assert sum(p[1] for p in own) == own[0][2] and own[0][2].bit_count() == 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_pipeline_returns_the_packed_ids(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "word_bpe_49k.json"))
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs.where("doc_id = 7"), "").collect()
    ids = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start))
    assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(TEXTS[7], add_special_tokens=False).ids, 1]
    assert all(p.ids_crc32 == zlib.crc32(p.ids) for p in pieces)


def test_copies_do_not_decide_which_languages_are_learned(spark, monkeypatch):
    rows = [(f"{lang} {prose(i)}", lang) for lang, some in (("aa", range(8)), ("bb", range(100, 108))) for i in some for _ in range(200)]
    learned = []
    fit = language_id.LanguageModels.fit
    monkeypatch.setattr(language_id.LanguageModels, "fit", lambda counts: learned.append(counts) or fit(counts))
    language_id.train_language_models(spark.createDataFrame(rows, "text string, lang string"), docs_per_language=8)
    assert {lang: words[lang] for lang, words in learned[0].items()} == {"aa": 8, "bb": 8}


def test_language_of_unseen_texts(spark):
    languages = {"aa": "bcd", "bb": "fgh"}
    rng = np.random.default_rng(1)
    text = lambda letters: " ".join("".join(rng.choice(list(letters + "eo"), 5)) for _ in range(30))
    train = spark.createDataFrame([(text(letters), lang) for lang, letters in languages.items() for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    models = language_id.train_language_models(train)
    tests = [(text(letters), lang) for lang, letters in languages.items() for _ in range(10)] + [(None, "und"), ("", "und"), ("12 34!", "und")]
    found = language_id.identify_language(spark.createDataFrame(tests, "text string, expected string"), models).collect()
    assert all(row.language.lang == row.expected and 0 <= row.language.score <= 1 for row in found)


def test_quality_classifier_separates_held_out_texts(spark):
    junk = lambda i: " ".join(word + "###" for word in prose(i).split())
    rows = [(prose(i), 1) for i in range(60)] + [(junk(i), 0) for i in range(60)] + [("", None)]
    vectors = spark.createDataFrame(rows, "text string, quality int").withColumn("features", quality_classifier.text_features("text"))
    model = quality_classifier.train_quality(vectors)
    tests = spark.createDataFrame([(prose(i), 1) for i in range(100, 120)] + [(junk(i), 0) for i in range(100, 120)], "text string, good int")
    scored = quality_classifier.score_quality(tests.withColumn("features", quality_classifier.text_features("text")), model).collect()
    assert all((row.score >= 0.5) == bool(row.good) for row in scored)
    untrained = quality_classifier.train_quality(vectors.limit(0))
    assert untrained.scores(np.zeros((1, len(quality_classifier.FEATURES))))[0] == pytest.approx(0.5)


def test_main_text_without_the_parts_around_it(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
        "<div class='cookie-notice'>We use cookies on this page for many reasons.</div><article><h1>A &amp; B</h1><p>First <b>bold</b>\n text.<p>Caf&eacute;"
        "<script>var x='</p>'</script></article><section id=comments><p>Great post, thanks for sharing it with us all!</p></section><footer>&copy; 2020</footer>"
    )
    rows = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "<p>Plain page with a few words of text and no frame at all.")], "page_id int, html string")
    found = {row.page_id: row.text for row in html_text.extract_main_text(rows).collect()}
    assert found == {0: "A & B First bold text. Café", 1: "", 2: "", 3: "Plain page with a few words of text and no frame at all."}


@pytest.mark.parametrize("before", [
    "<datalist id=a><option value=x><option value=y></datalist>",
    "<svg viewBox='0 0 1 1'/>",
    "<svg-icon></svg-icon><button-group></button-group>",
    "<div><button>Menu</div>",
    "<select><option>One<option>Two</select>",
    "<svg><title>Icon</title><path d='M0'/></svg><script>if (a</b/) '</p>'</script>",
])
def test_text_after_an_element_without_page_text_stays(before):
    blocks = html_text.text_blocks(f"<body>{before}<article><p>First part.<p>Second part.</article>")
    assert [block[0] for block in blocks] == ["First part.", "Second part."]


def test_main_text_inside_a_form_stays(spark):
    body, search = prose(1, 60), "<form><p>Search all of our pages here</form>"
    pages = [f"<form id=f1><div><p>{body}</div></form>", f"<form id=f1><nav><a href=/>Home</a></nav><article><p>{body}</article></form>", f"{search}<div><p>{body}</div>"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")
    assert [row.text for row in html_text.extract_main_text(rows).orderBy("page_id").collect()] == [body] * 3


def test_personal_data_is_found_and_masked(spark):
    # Addresses, numbers and the key are made up for the test.
    text = "é mail a.b@x.example.com, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (202) 555-0143 now; token = \"0123456789abcdef0123456789abcdef\""
    rows = spark.createDataFrame([(0, text, 1), (1, None, 2), (2, "", 3), (3, "1" * 50_000 + "@" * 1000, 4)], "doc_id int, text string, spans int")
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(rows.drop("spans")).collect()}
    assert masked[0] == "é mail <email>, ip <ip> or 10.0.0.256, card <card>, call <phone> now; token = \"<credential>\""
    assert masked[1] is None and masked[2] == "" and len(masked[3]) == 51_000


def test_nearest_neighbours_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 16))
    vectors[7] = vectors[8] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest_neighbours(table, table["vec_id"] % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        best = np.lexsort((np.arange(600), -scores.round(12)))[:5]
        own = sorted((row.rank, row.vec_id) for row in found if row.query_id == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in own} & set(best.tolist()))
        if query == 0:
            assert [i for _, i in own][:2] == [7, 8]
    assert hits >= 0.9 * 60


def test_digest_of_an_unchanged_text_is_its_own(spark, tmp_path):
    spark.createDataFrame([(1, "short"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {row.doc_id: row for row in repeated_passages.repeated_passage_report(spark, str(tmp_path)).collect()}
    assert rows[1].kept_sha256 == hashlib.sha256(b"short").hexdigest() and rows[2].n_bytes == rows[2].n_removed == 0
