"""Quality rules whose cutoffs are chosen with a guarantee on falsely rejected documents.

Every document gets simple counts of words, symbols and repetitions, all computed by Spark expressions.  A rule
rejects a document when one of four ratios exceeds a cutoff.  The cutoffs are not set by hand: labelled good
documents of each stratum (a language, say) are a holdout, and a rule is tightened level by level only as long as an
exact binomial test shows that the share of good documents it rejects is below its allowance.  Levels are tested in
a fixed order that stops at the first failure, and the error level is divided by the number of rules and strata, so
with probability ``1 - ERROR`` every stratum loses at most a share ``RISK`` of its good documents.
"""

from __future__ import annotations

import math
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.lake import checkpoint_table

RISK = 0.02    # good documents a stratum may lose to all rules together
ERROR = 0.05   # probability that this fails in any stratum
LEVELS = 100   # cutoffs tried per rule
RULES = {      # ratio and its value at the laxest level
    "symbols_per_char": ("n_symbols / word_chars", 1.0),
    "repeated_lines": ("n_dup_lines / n_lines", 1.0),
    "repeated_phrases": ("n_repeat_words / n_words", 1.0),
    "chars_per_word": ("word_chars / n_words", 50.0),
}
_WHITE = " \t\n\u000b\f\r"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _window_key(words: Column, i: Column, seed: int) -> Column:
    """Hash of the three words from word ``i`` on."""
    return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2), F.lit(seed))


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    Each window is one number: its hash above, its position in the low bits.  Sorting brings equal windows together.
    In a text of millions of words the positions leave few bits to the hash, so windows found that way are compared
    once more among themselves by another hash.
    """
    n = F.size(words)
    mask = F.expr("shiftleft(1L, CAST(ceil(log2(n_words + 1)) AS INT)) - 1")

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a.bitwiseXOR(b) <= mask, F.lit(False)) & (a.bitwiseXOR(b) >= 0)

    def repeated(at: Column, seed: int) -> Column:
        """Those of the windows at some positions that equal another of them, in order."""
        def places(ordered: Column) -> Column:
            twice = F.filter(ordered, lambda x, j: same(x, F.get(ordered, j + 1)) | ((j > 0) & same(x, F.get(ordered, j - 1))))
            return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(mask)))

        keys = F.transform(at, lambda i: _window_key(words, i.cast("int"), seed).bitwiseAND(F.bitwise_not(mask))
                           .bitwiseOR(i.cast("long")))
        return _once(F.sort_array(keys), places)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3))).cast("long"))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, s: total + s)

    found = repeated(F.sequence(F.lit(0), n - 3), 0)
    return F.when(n < 3, F.lit(0).cast("long")).otherwise(_once(_once(found, lambda at: repeated(at, 1)), covered))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed")


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and base_failed.

    Words are runs free of ASCII white space; lines count only with a word in them.  NULL texts count as empty.
    Columns that already have one of these names are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in COUNTS]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.translate(line, _WHITE, "") != "")
    counted = docs.select(*kept, words.alias("__words"), lines.alias("__lines"),
                          F.length(F.translate(body, _WHITE, "")).cast("long").alias("word_chars"),
                          (F.length(body) - F.length(F.translate(body, "#*$%&|<>", ""))).cast("long").alias("n_symbols"))
    counted = counted.select(*kept, "__words", F.size("__words").cast("long").alias("n_words"), "word_chars", "n_symbols",
                             F.size("__lines").cast("long").alias("n_lines"),
                             (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"))
    counted = counted.withColumn("n_repeat_words", _repeated_words(F.col("__words"))).drop("__words")
    return counted.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def _level(rule: str) -> Column:
    """Level of a document under a rule, 0 to ``LEVELS``; a cutoff at level k rejects the documents above k."""
    ratio, top = RULES[rule]
    return F.coalesce(F.least(F.lit(LEVELS), F.ceil(F.expr(ratio) * LEVELS / top)), F.lit(0)).cast("int")


def binomial_tail(rejected: int, n: int, risk: float) -> float:
    """Probability of at most ``rejected`` rejections among ``n`` documents if each is rejected with ``risk``."""
    logs = [math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(risk)
            + (n - k) * math.log1p(-risk) for k in range(rejected + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def tightest_level(histogram: dict[int, int], risk: float, error: float) -> int:
    """Lowest level whose share of rejected documents is proven to be below ``risk``; ``LEVELS`` rejects nothing."""
    n, above, level = sum(histogram.values()), 0, LEVELS
    while level > 0:
        above += histogram.get(level, 0)
        if binomial_tail(above, n, risk) > error:
            break
        level -= 1
    return level


def fit_cutoffs(labelled: DataFrame, stratum: str) -> dict[str, dict[str, int]]:
    """Cutoff level by stratum and rule, from the counts of labelled good documents.

    Only one histogram per stratum and rule leaves Spark.  Strata with too few labels to prove anything get no
    cutoffs; documents without a stratum neither.
    """
    levels = F.array(*[F.struct(F.lit(r).alias("rule"), _level(r).alias("level")) for r in RULES])
    rows = (labelled.where(~F.col("base_failed") & F.col(stratum).isNotNull())
            .select(F.col(stratum).alias("stratum"), F.explode(levels).alias("x"))
            .groupBy("stratum", "x.rule", "x.level").agg(F.count("*").alias("n")).collect())
    histograms: dict[str, dict[str, dict[int, int]]] = {}
    for r in rows:
        histograms.setdefault(r.stratum, {}).setdefault(r.rule, {})[r.level] = r.n
    risk, error = RISK / len(RULES), ERROR / len(RULES) / max(len(histograms), 1)
    return {s: {rule: tightest_level(h, risk, error) for rule, h in rules.items()} for s, rules in histograms.items()}


def with_verdict(counts: DataFrame, cutoffs: dict[str, dict[str, int]], stratum: str) -> DataFrame:
    """Add ``kept``: false for documents that fail the base rule or exceed a cutoff of their stratum."""
    fine = F.lit(True)
    for rule in RULES:
        limits = [F.lit(x) for s, levels in cutoffs.items() for x in (s, levels[rule])]
        if limits:
            fine = fine & (_level(rule) <= F.coalesce(F.create_map(*limits)[F.col(stratum)], F.lit(LEVELS)))
    return counts.withColumn("kept", ~F.col("base_failed") & fine)


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang",
          quality: str = "quality") -> DataFrame:
    """Counts and verdict of every document; ``labels`` holds ids and ``quality`` (1: good).

    One row per row of ``docs``; an id labelled twice counts as good if both labels say so.  Without labels only the
    base rule rejects.  The counts are written once to the shared checkpoint folder, without texts.
    """
    slim = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{stratum}`").alias("stratum"),
                       F.col(f"`{text}`").alias("text"))
    counts = checkpoint_table(with_counts(slim).drop("text"), "quality_counts")
    good = labels.groupBy(F.col(f"`{doc_id}`").alias("doc_id")).agg(F.min(quality).alias("q")).where("q = 1")
    return with_verdict(counts, fit_cutoffs(counts.join(good, "doc_id", "left_semi"), "stratum"), "stratum")
