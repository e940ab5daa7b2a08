"""Finds personal data by labelling functions whose reliability is estimated from the data.

Exact patterns give the base spans: e-mail addresses, IP addresses, payment cards and telephone numbers. Looser
patterns propose further candidates: addresses spelt out with "at" and "dot", and telephone numbers without a
country code. Labellers then vote on every span:

- *gazetteer*: it ends in a known top-level domain, or starts with a known country or area code or card issuer;
- *context*: a word such as "mail" or "call" stands before it;
- *separators*: it is written with the separators usual for its kind.

Expectation-maximisation estimates how often each labeller votes for true and for false spans; base spans are known
to be true. A logistic regression trained on the resulting probabilities decides on the candidates. Base spans always
stay. All work on rows is done by Spark functions; only the counts of vote patterns, at most 16 per kind, reach the driver.
"""

from __future__ import annotations

from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELLERS = ("gazetteer", "context", "separators")

# Possessive quantifiers keep Java from recursing on long runs. A match starts where a run does, or where the last
# match ended (\G); any later start in the same run would fail in the same way.
_BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?:\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]++"
             r"(?:(?:\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.)-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])",
}
_TOP_LEVEL = "com|org|net|edu|gov|io|info|de|fr|es|uk|it|nl|eu|ch|at|pl|se|jp|cn|in|br|ca|au|us"
_KNOWN = {
    "email": rf"(?i)(?:\.|dot[)\]]?\x20?)(?:{_TOP_LEVEL})$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9]{2}|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    # Without a country code: neither the area code nor the exchange behind it begins with 0 or 1.
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9][0-8][0-9]\)?[\x20.-]?[2-9])",
}
_CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|write|contact|address|schreib\w*|courriel|correo)\b",
    "ip": r"(?i)\b(?:ip|server|host|address|login|from)\b",
    "card": r"(?i)\b(?:card|credit|visa|mastercard|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:call|phone|tel|telephone|mobile|cell|fax|contact|ruf\w*|t[eé]l[eé]fono?)\b",
}
_SEPARATED = {"email": "@", "ip": r"\.", "card": r"[0-9][\x20-][0-9]", "phone": r"[\x20().-]"}

#: Characters before a span that may hold a context word.
CONTEXT_CHARS = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    """The check digit of a card number is right."""
    def value(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (i % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.transform(F.split(F.reverse(_digits(text)), "(?!$)"), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return text.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.length(_digits(text)).between(16, 19) & _luhn(text)
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def _spans(text: Column, pattern: str, kind: str, check) -> Column:
    """Offsets, text and left context of the pattern's valid matches, in order, without leaving the row."""
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)
    span = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("text"), F.lit("").alias("before"))
    none = F.filter(F.array(span), lambda s: F.lit(False))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("text"),
                         F.right(pair["between"], F.lit(CONTEXT_CHARS)).alias("before"))
        return F.struct(end.alias("at"), F.when(check(kind, pair["match"]), F.concat(state["spans"], F.array(found)))
                        .otherwise(state["spans"]).alias("spans"))

    # zip_with pads the shorter array: the text after the last match has none.
    pairs = F.filter(F.zip_with(between, matches, lambda b, m: F.struct(b.alias("between"), m.alias("match"))),
                     lambda p: p["match"].isNotNull())
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]
    return F.when(F.size(matches) > 0, walked).otherwise(none)


def _votes(kind: str, span: Column) -> list[Column]:
    return [span["text"].rlike(_KNOWN[kind]).cast("int"), span["before"].rlike(_CONTEXT[kind]).cast("int"),
            span["text"].rlike(_SEPARATED[kind]).cast("int")]


def _reliabilities(base: dict[tuple[int, ...], int], candidates: dict[tuple[int, ...], int],
                   rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Share of true candidates, and each labeller's rate of votes for true and for false spans, by expectation-maximisation."""
    share, rates = 0.5, [(0.8, 0.2)] * len(LABELLERS)
    for _ in range(rounds):
        true = {v: n * _posterior(v, share, rates) for v, n in candidates.items()}
        n_true, n_all, n_base = sum(true.values()), sum(candidates.values()), sum(base.values())
        share = (n_true + 1) / (n_all + 2)
        rates = [((sum(t for v, t in [*true.items(), *base.items()] if v[i]) + 4) / (n_true + n_base + 5),
                  (sum(candidates[v] - t for v, t in true.items() if v[i]) + 1) / (n_all - n_true + 5)) for i in range(len(LABELLERS))]
    return share, rates


def _posterior(votes: tuple[int, ...], share: float, rates: list[tuple[float, float]]) -> float:
    odds = log(share / (1 - share))
    for vote, (true, false) in zip(votes, rates):
        odds += log(true / false) if vote else log((1 - true) / (1 - false))
    return 1 / (1 + exp(-max(-30.0, min(30.0, odds))))


def _classifier(base: dict[tuple[int, ...], int], counts: dict[tuple[int, ...], int], rounds: int = 500) -> list[float]:
    """Weights (bias first) of a logistic regression on the candidates' votes, trained on the estimated probabilities."""
    share, rates = _reliabilities(base, counts)
    target = {v: _posterior(v, share, rates) for v in product((0, 1), repeat=len(LABELLERS))}
    total = sum(counts.values())
    weights = [0.0] * (len(LABELLERS) + 1)
    for _ in range(rounds):
        slope = [-0.001 * w for w in weights]
        for votes, wanted in target.items():
            gap = wanted - 1 / (1 + exp(-sum(w * x for w, x in zip(weights, (1, *votes)))))
            part = (counts.get(votes, 0) + 1) / (total + len(target))
            slope = [s + part * gap * x for s, x in zip(slope, (1, *votes))]
        weights = [w + 2.0 * s for w, s in zip(weights, slope)]
    return weights


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, added)`` per row of ``docs(doc_id, text)``: arrays of ``(kind, start, end)``.

    Offsets count characters, the end is exclusive, and spans are ordered by kind (e-mail, IP, card, phone), then
    start. ``base`` holds the matches of the exact patterns, leftmost first and without overlaps within a kind:
    addresses, IP numbers with parts up to 255, card numbers of 16 to 19 digits with a valid check digit, and phone
    numbers of 8 to 15 digits. ``added`` holds the further spans the classifier accepts; none overlaps a base span.
    Null and empty texts have no spans. Repeated rows get equal results; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", *(_spans(text, _BASE[k], k, _valid).alias(f"base_{k}") for k in KINDS),
                        *(_spans(text, _LOOSE[k], k, lambda kind, match: F.lit(True)).alias(f"loose_{k}") for k in _LOOSE))

    def apart(span: Column) -> Column:
        free = F.lit(True)
        for other in KINDS:
            free &= ~F.exists(f"base_{other}", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        return free

    found = found.select("doc_id", *(f"base_{k}" for k in KINDS), *(F.filter(f"loose_{k}", apart).alias(f"loose_{k}") for k in _LOOSE))

    def kept(kind: str, loose: Column, weights: list[float]) -> Column:
        def wanted(span: Column) -> Column:
            score = F.lit(weights[0])
            for w, vote in zip(weights[1:], _votes(kind, span)):
                score = score + w * vote
            return score > 0
        return F.filter(loose, wanted)

    def vote_rows(kind: str, spans: str, is_base: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), F.lit(is_base).alias("is_base"),
                                                     *(v.alias(n) for v, n in zip(_votes(kind, s), LABELLERS))))

    votes = [vote_rows(k, f"base_{k}", True) for k in _LOOSE] + [vote_rows(k, f"loose_{k}", False) for k in _LOOSE]
    counted = found.select(F.explode(F.concat(*votes)).alias("v")).groupBy("v").count().collect()   # at most 16 per kind

    def patterns(kind: str, is_base: bool) -> dict[tuple[int, ...], int]:
        return {tuple(r.v[n] for n in LABELLERS): r["count"] for r in counted if r.v.kind == kind and r.v.is_base == is_base}

    weights = {k: _classifier(patterns(k, True), patterns(k, False)) for k in _LOOSE}

    def plain(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return found.select("doc_id", F.concat(*(plain(k, F.col(f"base_{k}")) for k in KINDS)).alias("base"),
                        F.concat(*(plain(k, kept(k, F.col(f"loose_{k}"), weights[k])) for k in _LOOSE)).alias("added"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark, base_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``: counts and a digest of the base spans, and all spans."""
    from tessera.session import read_table

    found = personal_data(read_table(spark, base_dir, "documents"))
    def of_kind(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    place = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(place, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *map(of_kind, KINDS), F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(ordered).alias("spans"))
