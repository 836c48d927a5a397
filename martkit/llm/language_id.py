"""Language identification with character language models.

One interpolated Kneser-Ney model per language gives the probability of each
character of a word after up to three others.  All models share sorted arrays of
n-gram hashes, so one binary search serves every language.  A document gets the
language with the lowest cross-entropy per character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from martkit.llm.common import held_out, text_udf

ORDER = 4
DISCOUNT = 0.75
DOCS_PER_LANGUAGE = 500
MAX_KNOWN = 500_000  # words whose scores a worker remembers
HAS_WORD = r"[^\s\x1c-\x1f\x85\p{Z}]"  # a character that str.split() keeps
UNKNOWN = "und"


def _grams(words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each character of ' word ', for n = 0 to ORDER, and each character's depth in its word.

    A gram's hash comes from its context's hash and its last character, so
    ``hashes[n - 1]`` one place earlier is the context of ``hashes[n]``.
    """
    codes = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    depth = np.arange(len(codes) - 1) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    depth = np.append(depth, 0)
    hashes = [np.zeros(len(codes), np.uint64)]
    for _ in range(ORDER):
        h = (np.roll(hashes[-1], 1) * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes.append(h ^ (h >> np.uint64(31)))
    return hashes, depth


@dataclass
class LanguageModels:
    """Sorted gram hashes per order with one column of values for every language."""

    languages: list[str]
    grams: list[np.ndarray]
    probabilities: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    uniform: float
    entropy_limit: float = np.inf
    margin_scale: float = 1.0

    @classmethod
    def fit(cls, counts: dict[str, dict[str, int]]) -> LanguageModels:
        """Fit from word counts by language."""
        languages = sorted(counts)
        seen = [[] for _ in range(ORDER + 1)]  # per order: gram, context, suffix, at word start, language, count
        alphabet = {" "}
        for at, language in enumerate(languages):
            words = list(counts[language])
            alphabet.update(*words)
            times = np.fromiter(counts[language].values(), np.int64, len(words))
            hashes, depth = _grams(words)
            # A word's closing blank is the next word's opening one; count it for the word it closes.
            weight = np.append(np.repeat(times, np.fromiter(map(len, words), np.int64, len(words)) + 1), 0)
            weight = np.roll(weight, 1)
            depth = np.where(depth == 0, np.roll(depth, 1) + 1, depth)
            for n in range(1, ORDER + 1):
                use = (np.arange(len(depth)) > 0) & (depth >= n - 1)
                table = np.stack([hashes[n], np.roll(hashes[n - 1], 1), hashes[n - 1], (depth == n - 1).astype(np.uint64)])[:, use]
                grams, first, place = np.unique(table[0], return_index=True, return_inverse=True)
                seen[n].append((*table[:, first], np.full(len(grams), at), np.bincount(place, weight[use])))
        uniform = 1 / (len(alphabet) + 1)
        model = cls(languages, [], [], [], [], uniform)
        tables = [None, *([np.concatenate(column) for column in zip(*parts)] for parts in seen[1:])]
        for n in range(1, ORDER + 1):
            gram, context, suffix, start, language, count = tables[n]
            if n < ORDER:  # lower orders count the different characters before a gram, unless a word starts with it
                longer = tables[n + 1]
                pairs, types = np.unique(np.stack([longer[2], longer[4].astype(np.uint64)]), axis=1, return_counts=True)
                known = dict(zip(zip(*pairs.tolist()), types.tolist()))
                kinds = np.array([known.get(key, 0) for key in zip(gram.tolist(), language.tolist())], float)
                count = np.where((start == 1) | (kinds == 0), count, kinds)
            keys, first, row = np.unique(gram, return_index=True, return_inverse=True)
            heads, head = np.unique(context, return_inverse=True)
            totals, kinds = np.zeros((len(heads), len(languages))), np.zeros((len(heads), len(languages)))
            np.add.at(totals, (head, language), count)
            np.add.at(kinds, (head, language), 1)
            lower = np.full((len(keys), len(languages)), uniform)
            if n > 1:
                lower = model.look_up(n - 1, suffix[first], None, lower)
            backoff = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1.0)
            own = np.zeros((len(keys), len(languages)))
            own[row, language] = np.maximum(count - DISCOUNT, 0) / totals[head, language]
            model.grams.append(keys)
            model.probabilities.append(own + backoff[head[first]] * lower)
            model.contexts.append(heads)
            model.backoffs.append(backoff)
        return model

    def look_up(self, n: int, gram: np.ndarray, context: np.ndarray | None, lower: np.ndarray) -> np.ndarray:
        """Probability of each gram's last character: its own value if the gram is known, else the lower order's, scaled."""
        keys = self.grams[n - 1]
        at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
        found = keys[at] == gram
        result = self.probabilities[n - 1][at]
        missing = np.flatnonzero(~found)
        if len(missing):
            scaled = lower[missing]
            if context is not None:
                heads = self.contexts[n - 1]
                where = np.minimum(np.searchsorted(heads, context[missing]), len(heads) - 1)
                scaled = np.where((heads[where] == context[missing])[:, None], scaled * self.backoffs[n - 1][where], scaled)
            result[missing] = scaled
        return result

    def word_costs(self, words: list[str]) -> np.ndarray:
        """Per word: nats under each language, then its characters with one blank, then 1 if it has a letter."""
        hashes, depth = _grams(words)
        ends = depth == 0
        depth = np.where(ends, np.roll(depth, 1) + 1, depth)
        p = np.full((len(depth), len(self.languages)), self.uniform)
        for n in range(1, ORDER + 1):
            use = depth >= n - 1
            p[use] = self.look_up(n, hashes[n][use], np.roll(hashes[n - 1], 1)[use], p[use])
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        costs = np.add.reduceat(-np.log(p[1:]), np.cumsum(lengths) - lengths, axis=0)
        letters = np.fromiter((any(map(str.isalpha, word)) for word in words), float, len(words))
        return np.column_stack([costs, lengths, letters])


class Identifier:
    """Scores documents as sums over their words; remembers words up to a bound."""

    def __init__(self, models: LanguageModels):
        self.models, self.rows = models, {}
        self.costs = np.zeros((0, len(models.languages) + 2))

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """Sums of the word costs for every text."""
        if len(self.rows) > MAX_KNOWN:
            self.rows, self.costs = {}, self.costs[:0]
        documents = [(text or "").lower().split() for text in texts]
        new = list(set().union(*documents) - self.rows.keys())
        if new:
            self.rows.update(zip(new, range(len(self.costs), len(self.costs) + len(new))))
            parts = [self.models.word_costs(new[at : at + 20_000]) for at in range(0, len(new), 20_000)]
            self.costs = np.concatenate([self.costs, *parts])
        return np.array([self.costs[list(map(self.rows.__getitem__, words))].sum(axis=0) for words in documents]).reshape(len(texts), -1)

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence between 0 and 1, and whether the text fits no language well."""
        totals = self.totals(texts)
        entropy = totals[:, :-2] / np.maximum(totals[:, -2:-1], 1)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(best)), best]
        odds = np.exp((least[:, None] - entropy) / self.models.margin_scale)
        lettered = totals[:, -1] > 0
        names = [self.models.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)]
        return names, np.where(lettered, 1 / odds.sum(axis=1), 0.0), ~lettered | (least > self.models.entropy_limit)


def train_language_models(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModels:
    """Fit models on (text, lang) rows.

    About `docs_per_language` different texts of each language are enough for
    character statistics; a language with fewer gives all it has.  They are picked
    by a hash of the text and each is taken once, however many copies it has, so
    what reaches the driver stays small at any input size.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_WORD)).select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return LanguageModels.fit({UNKNOWN: {"a": 1}})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))))
    draw = F.pmod("hash", F.lit(1 << 50)) / float(1 << 50)
    picked = sorted((row["lang"], row["text"]) for row in labelled.where(draw < share[F.col("lang")]).select("lang", "text").distinct().toLocalIterator())
    counts: dict[str, dict[str, int]] = {}
    for lang, text in picked:
        words = counts.setdefault(lang, {})
        for word in text.lower().split():
            words[word] = words.get(word, 0) + 1
    counts = {lang: words for lang, words in counts.items() if words}
    models = LanguageModels.fit(counts or {UNKNOWN: {"a": 1}})
    totals = Identifier(models).totals([text for _, text in picked[:: max(1, len(picked) // 1000)]])
    entropy = np.sort(totals[:, :-2] / np.maximum(totals[:, -2:-1], 1), axis=1)
    if len(entropy):
        # Texts less likely than nearly all training texts are rejected; a usual lead over the runner-up counts as sure.
        models.entropy_limit = float(np.quantile(entropy[:, 0], 0.999) * 1.1)
        if entropy.shape[1] > 1:
            models.margin_scale = max(float(np.median(entropy[:, 1] - entropy[:, 0])) / 5, 1e-3)
    return models


def identify_language(documents: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add a struct column ``language`` (lang, score, rejected).

    A text that is missing or has no letter is 'und' with score 0.  The models are
    a few megabytes whatever the input, and go to every executor once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)
    fields = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])
    workers: dict[int, Identifier] = {}

    def identified(texts: list[str | None]) -> pa.Array:
        if not workers:
            workers[0] = Identifier(shared.value)
        names, scores, rejected = workers[0].identify(texts)
        return pa.StructArray.from_arrays([pa.array(names), pa.array(scores), pa.array(rejected)], fields.names)

    return documents.withColumn("language", text_udf(identified, fields)(text))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; two thirds of the documents teach the models."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    models = train_language_models(documents.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    marked = identify_language(documents.select("doc_id", "text"), models)
    return marked.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected"
    )
