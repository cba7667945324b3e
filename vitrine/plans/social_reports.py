"""Reports over social posts (``social_silver`` and the raw social table).

Reports that count posts work on one row per ``id_social`` (re-deliveries are
identical copies); the flagship counts every silver row, as the published
table holds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import text
from vitrine.operators.aggregates import average_by, one_per_key, order_by, share

EXPECTED_PLATFORMS = ["Facebook", "Instagram", "TikTok", "X (Twitter)"]


def posts(social: DataFrame) -> DataFrame:
    """One row per post id."""
    return one_per_key(social, "id_social")


def rating_by_platform(social: DataFrame) -> DataFrame:
    """Mean rating per platform, rounded to two decimals, lowest first (NULLs last, ties by platform)."""
    report = average_by(social.select("plataforma", "avaliacao"), "plataforma", "avaliacao",
                        "media_produtos", scale=2)
    return order_by(report, "media_produtos", "plataforma")


def social_rating_by_product(social: DataFrame) -> DataFrame:
    """Posts, rated posts, mean rating and share of 4-5 ratings per product."""
    p = posts(social.select("id_social", "produto", "avaliacao"))
    rated = F.count("avaliacao")
    return p.groupBy("produto").agg(
        F.count("*").alias("posts"),
        rated.alias("rated"),
        F.avg("avaliacao").alias("mean_rating"),
        share(F.count_if(F.col("avaliacao").isin(4, 5)), rated).alias("positive_share"),
    )


def rating_distribution_by_platform(social: DataFrame) -> DataFrame:
    """Posts per (platform, rating) and their share within the platform."""
    p = posts(social.select("id_social", "plataforma", "avaliacao"))
    counts = p.groupBy("plataforma", "avaliacao").agg(F.count("*").alias("posts"))
    # The window runs over the small aggregated result (platforms x ratings).
    w = Window.partitionBy("plataforma")
    return counts.withColumn("share", share(F.col("posts"), F.sum("posts").over(w)))


def reach_weighted_rating(social: DataFrame) -> DataFrame:
    """Per product, the reach-weighted mean rating beside the plain mean."""
    p = posts(social.select("id_social", "produto", "avaliacao", "influencia_autor")) \
        .where(F.col("produto").isNotNull())
    both = F.col("avaliacao").isNotNull() & F.col("influencia_autor").isNotNull()
    reach = F.when(both, F.col("influencia_autor").cast("bigint"))
    weighted = F.when(both, F.col("avaliacao").cast("bigint") * F.col("influencia_autor").cast("bigint"))
    out = p.groupBy("produto").agg(
        F.avg("avaliacao").alias("plain_mean"),
        F.sum(weighted).alias("__wsum"),
        F.sum(reach).alias("total_reach"),
    )
    return out.select(
        "produto", "plain_mean",
        F.when(F.col("total_reach") != 0, F.col("__wsum") / F.col("total_reach")).alias("weighted_mean"),
        "total_reach",
    )


def top_posts_by_reach(social: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` posts with the widest author reach per platform (ties by id).

    A ``row_number() <= k`` filter lets Spark keep only the top ``k`` rows of
    each platform inside every map task before the shuffle (a window group
    limit), so a platform with most of the posts does not form one huge sort.
    """
    p = posts(social.select("id_social", "plataforma", "influencia_autor", "produto", "avaliacao")) \
        .where(F.col("influencia_autor").isNotNull())
    w = Window.partitionBy("plataforma").orderBy(F.desc("influencia_autor"), F.asc("id_social"))
    ranked = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("plataforma", F.col("rank").cast("int").alias("rank"), "id_social",
                         "influencia_autor", "produto", "avaliacao")


def daily_posts_by_platform(social: DataFrame) -> DataFrame:
    """Posts and total author reach per day and platform."""
    p = posts(social.select("id_social", "data", "plataforma", "influencia_autor")) \
        .where(F.col("data").isNotNull())
    return p.groupBy("data", "plataforma").agg(
        F.count("*").alias("posts"),
        F.coalesce(F.sum(F.col("influencia_autor").cast("bigint")), F.lit(0).cast("bigint")).alias("reach"),
    )


def monthly_rating_by_category(social: DataFrame) -> DataFrame:
    """Monthly posts and mean rating (two decimals) per product category."""
    p = posts(social.select("id_social", "data", "categoria_produto", "avaliacao")) \
        .where(F.col("data").isNotNull())
    return p.groupBy("categoria_produto", F.year("data").alias("ano"), F.month("data").alias("mes")).agg(
        F.count("*").alias("posts"),
        F.round(F.avg("avaliacao"), 2).alias("mean_rating"),
    )


def product_buzz_by_month(social: DataFrame) -> DataFrame:
    """Posts, total reach and mean rating per product and month."""
    p = posts(social.select("id_social", "data", "produto", "influencia_autor", "avaliacao")) \
        .where(F.col("data").isNotNull() & F.col("produto").isNotNull())
    return p.groupBy("produto", F.year("data").alias("ano"), F.month("data").alias("mes")).agg(
        F.count("*").alias("posts"),
        F.coalesce(F.sum(F.col("influencia_autor").cast("bigint")), F.lit(0).cast("bigint")).alias("reach"),
        F.avg("avaliacao").alias("mean_rating"),
    )


def comment_word_counts(social: DataFrame) -> DataFrame:
    """Word frequencies over cleaned comments, ignoring case and Unicode form.

    Each comment is brought to its NFC form before it is cut into words.  Words
    are counted inside the comment and then once per word, with partial sums in
    every map task, so a very common word is no burden.
    """
    p = posts(social.select("id_social", "comentario")).where(F.col("comentario").isNotNull())
    found = p.select(text.words(text.folded("comentario")).alias("words"))
    counted = found.select("words", F.explode(F.array_distinct("words")).alias("word"))
    times = F.size("words") - F.size(F.array_remove("words", F.col("word")))
    return (counted.select("word", times.cast("bigint").alias("n"))
            .groupBy("word").agg(F.sum("n").alias("occurrences"), F.count("*").alias("posts")))


def rating_marker_audit(raw_social: DataFrame) -> DataFrame:
    """Classify raw comments by the shape of their rating marker, with counts and shares."""
    c = F.col("Comentario")
    marker = r"Nota \d"
    cls = (F.when(c.isNull(), "null")
            .when(~c.rlike(marker), "none")
            .when(F.regexp_count(c, F.lit(marker)) >= 2, "multiple")
            .when(c.startswith("Nota ") & c.rlike(r"^Nota \d"), "leading")
            .when(c.rlike(r"Nota \d(\d|\.\d)"), "extra_digits")
            .when(~c.rlike(r"Nota \d\s*$"), "not_final")
            .otherwise("standard"))
    counts = raw_social.select(cls.alias("marker_class")).groupBy("marker_class").agg(F.count("*").alias("rows"))
    w = Window.partitionBy()
    return counts.withColumn("share", share(F.col("rows"), F.sum("rows").over(w)))


def platform_name_variants(raw_social: DataFrame) -> DataFrame:
    """Raw platform spellings outside the expected names, with counts and the likely name."""
    v = raw_social.select(F.col("Plataforma").alias("raw_value"))
    off = v.where(F.col("raw_value").isNull() | ~F.col("raw_value").isin(EXPECTED_PLATFORMS))
    counts = off.groupBy("raw_value").agg(F.count("*").alias("rows"))
    folded = F.lower(F.trim(F.col("raw_value")))
    guess = F.lit(None).cast("string")
    for name in reversed(EXPECTED_PLATFORMS):
        guess = F.when(folded == name.lower(), F.lit(name)).otherwise(guess)
    guess = F.when(folded.isin("twitter", "x"), F.lit("X (Twitter)")).otherwise(guess)
    return counts.withColumn("suggested", guess)


def rating_anomaly_days(social: DataFrame, min_posts: int = 5, threshold: float = 3.0) -> DataFrame:
    """Days where a product's mean rating departs from its own usual level by more than ``threshold`` z."""
    p = posts(social.select("id_social", "produto", "data", "avaliacao")) \
        .where(F.col("produto").isNotNull() & F.col("data").isNotNull() & F.col("avaliacao").isNotNull())
    day = p.groupBy("produto", "data").agg(F.count("*").alias("posts"),
                                           F.avg("avaliacao").alias("day_mean"),
                                           F.sum("avaliacao").alias("__s"),
                                           F.sum(F.col("avaliacao") * F.col("avaliacao")).alias("__ss"))
    # Product level statistics from the day-level partial sums (no second pass over posts).
    prod = day.groupBy("produto").agg((F.sum("__s") / F.sum("posts")).alias("m"),
                                      F.sum("__ss").alias("ss"), F.sum("posts").alias("n"))
    prod = prod.select("produto", "m", F.sqrt(F.greatest(F.lit(0.0), F.col("ss") / F.col("n") - F.col("m") ** 2))
                       .alias("s"))
    joined = day.join(prod, "produto")
    z = (F.col("day_mean") - F.col("m")) / (F.col("s") / F.sqrt(F.col("posts")))
    return (joined.where((F.col("posts") >= min_posts) & (F.col("s") > 0))
                  .withColumn("z", z)
                  .where(F.abs(F.col("z")) > threshold)
                  .select("produto", "data", "posts", "day_mean", "z"))


def complaint_words(social: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` words that most set low-rated posts (1 or 2) apart from high-rated ones (4 or 5).

    A word's score is the share of low posts that contain it minus the share of
    high posts.  Words are ranked by the score's numerator over the product's
    common denominator, a whole number, so rounding never decides a tie.
    """
    p = posts(social.select("id_social", "produto", "comentario", "avaliacao")).where(
        F.col("produto").isNotNull() & F.col("comentario").isNotNull() & F.col("avaliacao").isin(1, 2, 4, 5))
    low, high = F.count_if(F.col("avaliacao") <= 2), F.count_if(F.col("avaliacao") >= 4)
    totals = p.groupBy("produto").agg(low.alias("low"), high.alias("high")).where("low > 0 AND high > 0")
    words = (p.select("produto", "avaliacao", F.explode(F.array_distinct(text.words(text.folded("comentario")))).alias("word"))
             .groupBy("produto", "word").agg(low.alias("low_posts"), high.alias("high_posts")))
    lead = F.col("low_posts") * F.col("high") - F.col("high_posts") * F.col("low")
    scored = words.join(totals, "produto").withColumn("lead", lead).where("lead > 0")
    w = Window.partitionBy("produto").orderBy(F.desc("lead"), "word")
    score = share(F.col("low_posts"), F.col("low")) - share(F.col("high_posts"), F.col("high"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("produto", "rank", "word", "low_posts", "high_posts", score.alias("score")))
