"""Linking quoted passages to the messages they come from, and conversations in reply order without quotes.

The lines of a message are grouped into passages by how many ``>`` stand before them.  Passages, their paragraphs and
their lines are normalised and hashed, so a quote of a part is recognised as well as one with new line breaks.  Each
part belongs to the message of the same conversation that wrote it first.  A quoted passage is linked if at least half
of it was written before, to the message that most of it belongs to.  The latest message quoted at the first level is
the one replied to.  Everything runs as Spark expressions, groupings and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.lake import checkpoint_table

_MARKS = r"^[\x20\t]*+(?:>[\x20\t]*+)++"  # possessive: thousands of marks in a row need no stack
_INTRODUCTION = r"(?i)^\s*(?:on|am|le|el)\b.*(?:wrote|schrieb|écrit|escribió)\s*:\s*$"


def _passages(text: Column) -> Column:
    """Runs of lines of one quote level: array<struct<level, body>>; lines that only introduce a quote are left out."""
    empty = F.expr("CAST(array() AS array<struct<level: int, body: string>>)")
    lines = F.transform(F.split(text, r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("body")))
    lines = F.filter(lines, lambda x: ~x["body"].rlike(_INTRODUCTION))
    # A run starts where the level differs from the line before; its lines are cut out by position.
    def runs(every: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(every) - 1),
                          lambda i: (i == 0) | (F.get(every, i)["level"] != F.get(every, i - 1)["level"]))

        def cut(from_: Column) -> Column:
            return F.transform(from_, lambda i, k: F.struct(
                F.get(every, i)["level"].alias("level"),
                F.array_join(F.transform(F.slice(every, i + 1, F.coalesce(F.get(from_, k + 1), F.size(every)) - i),
                                         lambda x: x["body"]), "\n").alias("body")))

        return F.transform(F.array(starts), cut)[0]

    return F.when(F.size(lines) > 0, F.transform(F.array(lines), runs)[0]).otherwise(empty)


def _parts(body: Column) -> Column:
    """A passage, its paragraphs and its lines: array<struct<kind, plain>>, without letter case, white space and
    punctuation; parts with nothing else are left out, and so are kinds that would only repeat the lines."""
    def of(kind: int, pieces: Column) -> Column:
        return F.transform(pieces, lambda x: F.struct(
            F.lit(kind).alias("kind"), F.trim(F.regexp_replace(F.lower(x), r"[^\p{L}\p{M}\p{N}]+", " ")).alias("plain")))

    paragraphs = F.split(body, r"\n\s*\n")
    several = of(0, F.filter(F.array(body), lambda x: x.contains("\n")))
    return F.filter(F.concat(several, of(1, F.filter(paragraphs, lambda x: x.contains("\n"))), of(2, F.split(body, "\n"))),
                    lambda x: x["plain"] != "")


def reply_ordered(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """One row per message: conversation, turn, ``reply_to``, ``root``, ``depth``, ``n_quotes``, ``n_linked``, ``body``.

    ``turn`` orders the messages of a conversation and identifies them in it.  ``reply_to`` is the turn replied to,
    ``root`` the turn that started the chain and ``depth`` the number of replies between; ``body`` is the message
    without quotes.  Rows are sorted by conversation, root, depth and turn.

    A message without quotes, or whose quotes nobody wrote before it, starts a chain.  Of rows that repeat a turn the
    one with the smallest text counts.  NULL texts are empty messages; rows without conversation or turn are their
    own chain and come first.
    """
    rows = messages.select(F.col(f"`{conversation}`").alias("conv"), F.col(f"`{turn}`").alias("turn"),
                           F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    keyed = rows.where("conv IS NOT NULL AND turn IS NOT NULL").groupBy("conv", "turn").agg(F.min("text").alias("text"))
    loose = rows.where("conv IS NULL OR turn IS NULL")
    parsed = checkpoint_table(keyed.unionByName(loose).select("conv", "turn", _passages(F.col("text")).alias("passages")),
                              "passages")
    own = F.filter("passages", lambda p: p["level"] == 0)
    cited = F.filter("passages", lambda p: p["level"] > 0)
    hashed = (parsed.select("conv", "turn", F.posexplode("passages").alias("passage", "p"))
              .select("conv", "turn", "passage", "p.level", F.explode(_parts(F.col("p.body"))).alias("x"))
              .select("conv", "turn", "passage", "level", "x.kind", F.length("x.plain").alias("chars"),
                      F.xxhash64("x.plain").alias("digest")))
    source = hashed.where("level = 0").groupBy("conv", "digest").agg(F.min("turn").alias("source"))
    shared = hashed.where("level > 0").join(source, ["conv", "digest"], "left").withColumn(
        "source", F.when(F.col("source") < F.col("turn"), F.col("source")))
    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("chars")).otherwise(0)).alias(f"chars{k}") for k in range(3)]
    weighed = shared.groupBy("conv", "turn", "passage", "level", "source").agg(*by_kind)
    known = [F.sum(F.when(F.col("source").isNotNull(), F.col(f"chars{k}")).otherwise(0)) for k in range(3)]
    # Of equal weights the earliest message counts.
    weight = F.struct(F.expr("-(chars0 + chars1 + chars2)").alias("chars"), "source")
    best = F.min(F.when(F.col("source").isNotNull(), weight))
    linked = (weighed.groupBy("conv", "turn", "passage", "level")
              .agg(best["source"].alias("source"), F.greatest(*known).alias("known"), F.sum("chars2").alias("all"))
              .where("source IS NOT NULL AND 2 * known >= all"))
    links = linked.groupBy("conv", "turn").agg(F.max(F.when(F.col("level") == 1, F.col("source"))).alias("reply_to"),
                                               F.count("*").alias("n_linked"))
    links = checkpoint_table(links, "replies")
    result = (parsed.join(links, ["conv", "turn"], "left")
              .join(_chains(links.where("reply_to IS NOT NULL")), ["conv", "turn"], "left"))
    body = F.trim(F.array_join(F.transform(own, lambda p: F.trim(p["body"])), "\n"))
    return result.select(
        F.col("conv").alias(conversation), F.col("turn").alias(turn), "reply_to", F.coalesce("root", "turn").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"), F.size(cited).alias("n_quotes"),
        F.coalesce("n_linked", F.lit(0)).alias("n_linked"), body.alias("body")).orderBy(conversation, "root", "depth", turn)


def _chains(replies: DataFrame) -> DataFrame:
    """Root and depth of every reply, by doubling the distance that each reply looks back per round."""
    back = replies.select("conv", "turn", F.col("reply_to").alias("root"), F.lit(1).alias("depth"))
    while True:
        above = back.select("conv", F.col("turn").alias("root"), F.col("root").alias("higher"), F.col("depth").alias("more"))
        joined = back.join(above, ["conv", "root"], "left")
        back = checkpoint_table(joined.select("conv", "turn", F.coalesce("higher", "root").alias("root"),
                                              (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                              F.col("higher").isNotNull().alias("moved")), "chains")
        if back.where("moved").isEmpty():
            return back.drop("moved")
