"""Personal data found by labelers that vote, weighed by how reliable they turn out to be.

Patterns propose spans: strict ones, whose valid matches are always personal data, and loose ones for addresses and
numbers written in another way.  Three labelers vote on every span: its form, a gazetteer of endings and prefixes,
and the words before it.  Expectation-maximisation estimates from the votes alone how reliable each labeler is for
each kind and how likely each span is real; a naive Bayes classifier on the span's shape and votes is then trained on
these likelihoods and decides about the loose spans.

Everything runs as Spark expressions inside one row; only the numbers of spans per combination of votes and shape
(a few hundred rows, whatever the size of the corpus) reach the driver, where the two models are fitted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Java patterns; possessive repeats and the look-behind keep long runs linear without changing any match.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # Only runs of twelve digits or more, from their first digit on; shorter ones are no cards.
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?=[0-9](?:[\x20-]?+[0-9]){11})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:\(at\)|\[at\]|@| at ) ?[A-Za-z0-9-]++(?: ?(?:\(dot\)|\[dot\]| dot |\.) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-])",
}
# What a text must contain for a pattern to be worth running.
_NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Gazetteer: endings of mail domains, area and country prefixes, first digits of card issuers, private networks.
GAZETTEER = {"email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|br)$", "phone": r"^(?:\+?(?:1|3[0-9]|4[0-9]|55)\b|\()",
             "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)", "ip": r"^(?!0|127\.|255\.)"}
# Words just before a span that speak for its kind, and words that speak against personal data.
CONTEXT = {"email": r"(?i)(?:e-?mail|mail|contact|write)\W*$", "phone": r"(?i)(?:phone|tel|call|fax|mobile|whatsapp)\W*$",
           "card": r"(?i)(?:card|visa|mastercard|carte|tarjeta|karte)\W*$", "ip": r"(?i)(?:ip|address|host|server)\W*$"}
AGAINST = r"(?i)(?:version|isbn|order|invoice|page|total|price)\W*$"
BEFORE = 16  # characters of context in front of a span
ROUNDS = 50


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda v, i: F.when(i % 2 == 1, v * 2 - F.when(v > 4, 9).otherwise(0)).otherwise(v))
    return F.aggregate(doubled, F.lit(0), lambda a, v: a + v) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their positions (characters, end exclusive): array<struct<start, end, match>>.

    The pieces between the matches give the positions, so no match has to be searched for again.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.expr("CAST(array() AS array<struct<start: int, end: int, match: string>>)")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        item = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["out"], item).alias("out"))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("match")), lambda p: p["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, place, lambda s: s["out"])).otherwise(empty)


def _spans(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Candidate spans of one pattern with the labelers' votes (1 for, -1 against, 0 none) and the span's shape."""
    def voted(m: Column) -> Column:
        match = m["match"]
        before = F.substring(text, F.greatest(m["start"] - BEFORE + 1, F.lit(1)), F.least(m["start"], F.lit(BEFORE)))
        context = F.when(before.rlike(CONTEXT[kind]), 1).when(before.rlike(AGAINST), -1).otherwise(0)
        return F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit(strict).alias("strict"),
            (F.lit(1) if strict else F.when(match.rlike(r"[(\[@]"), 1).otherwise(0)).alias("form"),
            F.when(match.rlike(GAZETTEER[kind]), 1).otherwise(-1).alias("listed"), context.alias("context"),
            F.least(F.length(match) / 8, F.lit(4)).cast("int").alias("shape"))

    found = _matches(text, pattern)
    valid = F.filter(found, lambda m: _valid(kind, m["match"])) if strict else found
    return F.transform(valid, voted)


def _candidates(text: Column) -> Column:
    """All candidate spans of a text; loose ones only where no strict span overlaps them."""
    none = F.expr("CAST(array() AS array<struct<kind: string, start: int, end: int, strict: boolean, form: int, listed: int, "
                  "context: int, shape: int>>)")
    strict = F.concat(*[F.when(F.contains(text, F.lit(_NEEDS[k])), _spans(text, k, STRICT[k], True)).otherwise(none)
                        for k in KINDS])
    loose = F.concat(*[_spans(text, k, pattern, False) for k, pattern in LOOSE.items()])

    def clear(taken: Column) -> Column:
        return F.filter(loose, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))

    return F.transform(F.array(strict), lambda taken: F.concat(taken, clear(taken)))[0]


_VOTES = ("form", "listed", "context")


def estimate_reliability(counts: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[dict], list[float]]:
    """Expectation-maximisation over vote patterns: prior, per labeler the vote odds by class, posterior per pattern."""
    likely = [min(max(0.5 + 0.2 * sum(votes), 0.05), 0.95) for votes, _ in counts]
    prior, tables = 0.5, []
    for _ in range(ROUNDS):
        real = sum(n * p for (_, n), p in zip(counts, likely))
        total = sum(n for _, n in counts)
        prior = (real + 1) / (total + 2)
        tables = []
        for k in range(len(_VOTES)):
            table = {}
            for v in (-1, 0, 1):
                hit = sum(n * p for (votes, n), p in zip(counts, likely) if votes[k] == v)
                miss = sum(n * (1 - p) for (votes, n), p in zip(counts, likely) if votes[k] == v)
                table[v] = ((hit + 0.5) / (real + 1.5), (miss + 0.5) / (total - real + 1.5))
            tables.append(table)
        likely = []
        for votes, _ in counts:
            odds = math.log(prior / (1 - prior)) + sum(math.log(t[v][0] / t[v][1]) for t, v in zip(tables, votes))
            likely.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return prior, tables, likely


def fit(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Log-odds of the final classifier by ``kind/feature/value``, from the candidate spans of all documents."""
    spans = docs.select(F.explode(_candidates(F.col(f"`{text}`"))).alias("s")).select("s.*")
    rows = spans.groupBy("kind", *_VOTES, "shape").agg(F.count("*").alias("n")).collect()
    weights: dict[str, float] = {}
    for kind in KINDS:
        own = [r for r in rows if r.kind == kind]
        if not own:
            continue
        prior, _, likely = estimate_reliability([(tuple(r[v] for v in _VOTES), r.n) for r in own])
        weights[f"{kind}/prior"] = math.log(prior / (1 - prior))
        real, total = sum(r.n * p for r, p in zip(own, likely)), sum(r.n for r in own)
        for feature in (*_VOTES, "shape"):
            for value in {r[feature] for r in own}:
                hit = sum(r.n * p for r, p in zip(own, likely) if r[feature] == value)
                all_ = sum(r.n for r in own if r[feature] == value)
                weights[f"{kind}/{feature}/{value}"] = math.log((hit + 1) / (real + 2) / ((all_ - hit + 1) / (total - real + 2)))
    return weights


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal``: an array of (kind, start, end, strict), by start and then kind.

    Valid matches of the strict patterns are always in it; loose spans are in it when the classifier finds them more
    likely real than not.  NULL and empty texts have an empty array.  Rows are independent apart from the common
    classifier; an existing ``personal`` column is replaced.
    """
    weights = fit(docs, text)
    table = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None

    def likely(s: Column) -> Column:
        if table is None:
            return F.lit(False)
        parts = [F.concat_ws("/", s["kind"], F.lit(f), s[f].cast("string")) for f in (*_VOTES, "shape")]
        return sum((F.coalesce(table[p], F.lit(0.0)) for p in parts), F.coalesce(table[F.concat(s["kind"], F.lit("/prior"))],
                                                                                 F.lit(0.0))) > 0

    order = F.expr("map('email', 0, 'ip', 1, 'card', 2, 'phone', 3)")
    found = F.filter(_candidates(F.coalesce(F.col(f"`{text}`"), F.lit(""))), lambda s: s["strict"] | likely(s))
    ranked = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("rank"),
                                                                s["end"].alias("end"), s["kind"].alias("kind"),
                                                                s["strict"].alias("strict"))))
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "personal"]
    return docs.select(*kept, F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                                                                     s["strict"].alias("strict"))).alias("personal"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span of ``personal`` in the text by its kind in brackets, and drop ``personal``."""
    body = F.col(f"`{text}`")

    def replace(state: Column, s: Column) -> Column:
        gap = F.concat(state["out"], F.substring(body, state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out"))
                      ).otherwise(F.struct(s["end"].alias("at"), gap.alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("personal", start, replace, lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body))))
    return docs.withColumn(text, F.when(F.size("personal") > 0, clean).otherwise(body)).drop("personal")
