"""Personal data in texts: fixed patterns plus spans found by weak supervision.

Emails, IP addresses, card and phone numbers follow fixed rules.  Further
candidates are credentials and numbers written like national phones or
identities.  Three labelers propose them and vote on each: the shape of the value,
gazetteers (issuers' key prefixes, common passwords, dialling prefixes) and the
words before it.  Names of people aren't looked for: prose names public persons.
Expectation-maximisation estimates how reliable each labeler is, and its soft
labels train the classifier that decides on a span.  All work on texts is done by
built-in column functions; only a table of vote patterns reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,value:string,before:string>>"

# A pattern may start after a character of its own first class only where the
# last match ended (\G): the same matches as without, but linear on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("credential", "number")

# How access keys of well-known issuers begin.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "npm_", "pk_live_", "pk_test_", "sk_live_", "sk_test_", "xoxb-", "xoxp-")

# Words that common passwords are made of, digits and signs at their end left out.
COMMON_PASSWORDS = (
    "abc", "admin", "baseball", "batman", "changeme", "charlie", "dragon", "football", "freedom", "hello", "hunter", "iloveyou",
    "jordan", "killer", "letmein", "login", "master", "michael", "monkey", "mustang", "passw", "password", "pokemon", "princess",
    "qwerty", "qwertz", "root", "secret", "shadow", "soccer", "starwars", "summer", "sunshine", "superman", "test", "trustno",
    "welcome", "whatever", "winter", "azerty", "hallo", "motdepasse", "passwort", "schatz", "soleil",
)

# First digits of national numbers: French areas and mobiles, British cities and mobiles, German mobiles, American free lines.
DIALLING_PREFIXES = (
    "01", "02", "03", "04", "05", "06", "07", "09",
    "015", "016", "017",
    "800", "833", "844", "855", "866", "877", "888",
)

# Words that announce a credential or a number.
SECRET_WORDS = "password|passwort|passwd|passphrase|pwd|contraseña|mot de passe|secret|token|bearer|(?:api|access|private)[_\\x20-]?key"
NUMBER_WORDS = "telephone|telefon|téléphone|teléfono|tel|tél|phone|mobile|mobil|móvil|handy|cell|fax|call|ssn|passport"
ANNOUNCING = {
    "credential": rf"(?<![A-Za-z])(?i:{SECRET_WORDS})[\"']?\s{{0,4}}(?:[:=]{{1,2}}|is\s)\s{{0,4}}[\"']?",
    "number": rf"(?<![A-Za-z])(?i:{NUMBER_WORDS})[\x20.:=#]{{1,4}}",
}

# What each labeler proposes: any value after an announcing word, listed beginnings, and typical shapes.
PROPOSED = {
    "credential": "|".join((
        ANNOUNCING["credential"] + r"[^\s\"'<>,;]{5,}[A-Za-z0-9=!$%&*#]",
        rf"(?<![A-Za-z0-9_-])(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{12,}}+",
        r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])[A-Za-z0-9_]{20,}+",
    )),
    "number": "|".join((
        ANNOUNCING["number"] + r"\(?[0-9][0-9().\x20-]{5,17}[0-9](?![0-9])",
        r"(?<![0-9+.-])0[1-79](?:[\x20.-][0-9]{2}){4}(?![0-9-])",
        r"(?<![0-9+-])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{2,3}[\x20.-][0-9]{4}(?![0-9-])",
    )),
}

# Shapes that speak for personal data: a last part that mixes letters and digits; grouped digits.
SHAPES = {
    "credential": r"(?:^|[_-])(?=[^0-9_-]*[0-9])(?=[^A-Za-z_-]*[A-Za-z])[^_-]{8,}$",
    "number": r"^(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|\([0-9]{3}\).*|[0-9]{2}(?:[\x20.-][0-9]{2}){4}|[0-9]{3}[\x20.-][0-9]{3}[\x20.-][0-9]{3,4}|0[0-9]{2,4}[\x20-][0-9\x20]{6,9})$",
}


def matches(text: Column, pattern: str, possible: Column) -> Column:
    """Leftmost non-overlapping matches: start in code points, value, and up to 32 characters before it.

    ``possible`` is a cheap test that is true wherever the pattern can match.
    """
    gaps, found = F.split(text, F.lit(pattern), -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        span = F.struct(begin.alias("start"), part["value"].alias("value"), F.substring(part["gap"], -32, 32).alias("before"))
        return F.struct((begin + F.length(part["value"])).alias("at"), F.array_append(state["spans"], span).alias("spans"))

    parts = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    parts = F.filter(parts, lambda part: part["value"].isNotNull())
    return F.when(possible, F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(span: Column) -> Column:
    parts = F.split(F.regexp_replace(span["value"], r"(^|\.)0+", "$1"), r"\.")
    return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def base_spans(text: Column) -> dict[str, Column]:
    """Span arrays by kind; matches that fail their check are dropped."""
    dotted, digits = text.rlike(r"[0-9]\.[0-9]"), text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")
    return {
        "email": matches(text, EMAIL, text.contains("@")),
        "ip": F.filter(matches(text, IP, dotted), _is_ip),
        "card": F.filter(matches(text, CARD, digits), lambda s: F.length(_digits(s["value"])).between(13, 19) & F.call_function("luhn_check", _digits(s["value"]))),
        "phone": F.filter(matches(text, PHONE, text.contains("+")), lambda s: F.length(_digits(s["value"])).between(9, 15)),
    }


def candidates(text: Column) -> dict[str, Column]:
    """Arrays of further candidates by kind; an announcing word is no part of its candidate."""

    def found(kind: str) -> Column:
        def value_only(span: Column) -> Column:
            lead = F.regexp_extract(span["value"], f"^{ANNOUNCING[kind]}", 0)
            value = F.substring(span["value"], F.length(lead) + 1, F.length(span["value"]))
            before = F.substring(F.concat(span["before"], lead), -32, 32)
            return F.struct((span["start"] + F.length(lead)).alias("start"), value.alias("value"), before.alias("before"))

        return F.transform(matches(text, PROPOSED[kind], text.rlike(PROPOSED[kind])), value_only)

    return {kind: found(kind) for kind in ADDED_KINDS}


def is_listed(kind: str, value: Column) -> Column:
    """The gazetteers' vote."""
    if kind == "number":
        return F.length(_digits(value)).between(9, 11) & _digits(value).rlike(f"^(?:{'|'.join(DIALLING_PREFIXES)})")
    return value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})") | F.regexp_replace(F.lower(value), "[^a-z]+$", "").isin(*COMMON_PASSWORDS)


def signals(kind: str, span: Column) -> dict[str, Column]:
    """What the labelers and the classifier see of a candidate; the first three are the labelers' votes."""
    value, before = span["value"], span["before"]
    return {
        "shape": value.rlike(SHAPES[kind]),
        "gazetteer": is_listed(kind, value),
        "context": before.rlike(ANNOUNCING[kind] + "[^0-9]{0,16}$"),
        "assigned": before.rlike(r"[=:#]\s*[\"']?$"),
        "many_digits": F.length(_digits(value)) * 4 > F.length(value),
    }


VOTES, SIGNALS = 3, 5


@dataclass
class SpanClassifier:
    """Log-odds of a span being personal data: a bias and a weight for each signal that is (not) seen.

    Two labelers that agree always suffice.  One suffices where the texts show it
    to be reliable and the other signals fit.  A labeler without a vote abstains.
    """

    bias: float = -1.65
    seen: tuple[float, ...] = (1.1, 1.1, 1.1, 0.0, 0.0)
    unseen: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0, 0.0)

    @classmethod
    def fit(cls, patterns: list[tuple[tuple[bool, ...], int]], rounds: int = 50) -> SpanClassifier:
        """Fit from (signals, count) rows by expectation-maximisation, starting from the majority of the votes."""

        def rates(belief: list[float], signal: int) -> tuple[float, float]:
            """How often a signal is seen on true and on false spans."""
            result = []
            for share in (belief, [1 - b for b in belief]):
                total = sum(w * n for w, (_, n) in zip(share, patterns))
                result.append((sum(w * n for w, (row, n) in zip(share, patterns) if row[signal]) + 1) / (total + 2))
            return result[0], result[1]

        def within(low: float, value: float, high: float) -> float:
            return min(max(value, low), high)

        belief = [0.9 if sum(row[:VOTES]) >= 2 else 0.1 for row, _ in patterns]
        for _ in range(rounds):
            share = (sum(b * n for b, (_, n) in zip(belief, patterns)) + 1) / (sum(n for _, n in patterns) + 2)
            both = [rates(belief, k) for k in range(VOTES)]
            voters = cls(log(share / (1 - share)), tuple(log(t / f) for t, f in both), tuple(log((1 - t) / (1 - f)) for t, f in both))
            belief = [1 / (1 + exp(-within(-50, voters.log_odds(row), 50))) for row, _ in patterns]

        # Bounds keep rare kinds of data in sight where one kind rules the texts.
        seen, unseen = list(cls.seen), list(cls.unseen)
        for k in range(SIGNALS):
            true, false = rates(belief, k)
            if k < VOTES:
                seen[k] = within(1.1, log(true / false), 1.6)
            else:
                seen[k], unseen[k] = within(-0.25, log(true / false), 0.25), within(-0.25, log((1 - true) / (1 - false)), 0.25)
        return cls(seen=tuple(seen), unseen=tuple(unseen))

    def log_odds(self, row: tuple[bool, ...]) -> float:
        return self.bias + sum(s if hit else u for hit, s, u in zip(row, self.seen, self.unseen))

    def accepts(self, seen: dict[str, Column]) -> Column:
        """The decision on a span's signals as a column expression."""
        total = F.lit(self.bias)
        for hit, s, u in zip(seen.values(), self.seen, self.unseen):
            total = total + F.when(hit, s).otherwise(u)
        return total > 0


def train_span_classifiers(texts: DataFrame, text: str = "text") -> dict[str, SpanClassifier]:
    """One classifier per added kind, from the vote patterns of all candidates (at most 32 rows a kind)."""
    found = candidates(F.coalesce(F.col(text), F.lit("")))

    def votes(kind: str) -> Column:
        return F.transform(found[kind], lambda span: F.struct(F.lit(kind).alias("kind"), F.array(*signals(kind, span).values()).alias("row")))

    seen = texts.select(F.explode(F.concat(*map(votes, ADDED_KINDS))).alias("vote")).groupBy("vote.kind", "vote.row").count().collect()
    return {kind: SpanClassifier.fit(sorted((tuple(r["row"]), r["count"]) for r in seen if r["kind"] == kind)) for kind in ADDED_KINDS}


def find_personal_data(texts: DataFrame, classifiers: dict[str, SpanClassifier], text: str = "text") -> DataFrame:
    """(doc, spans): each row as a struct, and its (kind, start, end) in code points, ends exclusive, by kind and then start.

    Fixed-rule spans always stay; added ones never overlap them.  A missing text has no span.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    kinds = base_spans(content) | candidates(content)
    found = texts.select(F.struct("*").alias("doc"), F.struct(*(spans.alias(kind) for kind, spans in kinds.items())).alias("found"))

    def placed(kind: str) -> Column:
        return F.transform(
            F.col("found")[kind],
            lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), (s["start"] + F.length(s["value"])).alias("end"), s["value"].alias("value"), s["before"].alias("before")),
        )

    found = found.withColumn("base", F.concat(*map(placed, BASE_KINDS)))

    def added(kind: str) -> Column:
        def is_free(s: Column) -> Column:
            return ~F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))

        return F.filter(placed(kind), lambda s: classifiers[kind].accepts(signals(kind, s)) & is_free(s))

    spans = F.concat("base", *map(added, ADDED_KINDS))
    spans = F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc", spans.alias("spans"))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span by its kind in angle brackets; documents without one stay as they are."""
    content = F.col("doc")[text]
    found = find_personal_data(documents, train_span_classifiers(documents.select(text), text), text)
    in_order = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def mask(state: Column, span: Column) -> Column:
        """Text up to the span, then its mark; a span inside the one before leaves no mark of its own."""
        between = F.substring(content, state["at"] + 1, span["start"] - state["at"])
        mark = F.when(span["start"] >= state["at"], F.concat(between, F.lit("<"), span["kind"], F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["text"], mark).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(in_order, start, mask, lambda s: F.concat(s["text"], F.substring(content, s["at"] + 1, 2147483647)))
    masked = F.when(F.size("spans") > 0, masked).otherwise(content)
    return found.select(*((masked if name == text else F.col("doc")[name]).alias(name) for name in documents.columns))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of fixed-rule spans, a digest of them, and all spans of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(documents, train_span_classifiers(documents))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    return found.select(
        "doc.doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
