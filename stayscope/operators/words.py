"""The words that set a hotel's reviews apart from those of other hotels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.functions import normalize_text, text_tokens
from stayscope.session import stored


def distinctive_words(reviews: DataFrame, k: int = 10, hotel_col: str = "hotel_id", text_col: str = "text") -> DataFrame:
    """(hotel_id, rank, word, reviews, weight): the ``k`` most telling words of each hotel.

    A word weighs the number of the hotel's reviews that contain it times the logarithm of how
    much more often they do than reviews in general. Texts are reduced to counts per hotel and word
    before anything else, so common words and hotels with many reviews stay cheap.
    """
    words = reviews.where(F.col(hotel_col).isNotNull()).select(
        F.col(hotel_col).alias("hotel_id"), F.array_distinct(text_tokens(normalize_text(text_col))).alias("words")).where(
        F.size("words") > 0)
    # The empty word stands for the review itself, so one pass counts reviews and words.
    counts = stored(words.select("hotel_id", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word")).groupBy(
        "hotel_id", "word").agg(F.count(F.lit(1)).alias("reviews")), "hotel-words")
    sizes = counts.where("word = ''").select("hotel_id", F.col("reviews").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    everywhere = counts.where("word <> ''").groupBy("word").agg(F.sum("reviews").alias("c"))
    lift = (F.col("reviews") / F.col("n")) / (F.col("c") / F.lit(total))
    weighted = counts.join(everywhere, "word").join(sizes, "hotel_id").withColumn(
        "weight", F.round(F.col("reviews") * F.log(lift), 6)).where("weight > 0")
    order = Window.partitionBy("hotel_id").orderBy(F.desc("weight"), "word")
    return weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "hotel_id", "rank", "word", "reviews", "weight")


def lexicon_candidates(reviews: DataFrame, known: DataFrame, longest: int = 3, k: int = 100) -> DataFrame:
    """Words and phrases that mark good or poor reviews and are in no sentiment lexicon yet.

    ``reviews`` has lexicon, rating and text; ``known`` (lexicon, term) lists normalised terms that
    are there already. A term is the stronger, the further the mean rating of the reviews that
    contain it lies from the mean of all, and the more reviews that are. The first ``k`` on each
    side are kept.
    """
    rated = reviews.where("lexicon is not null and rating is not null and text is not null")
    means = rated.groupBy("lexicon").agg(F.avg("rating").alias("mean"))
    tokens = rated.select("lexicon", "rating", text_tokens(normalize_text("text")).alias("tokens")).where(F.size("tokens") > 0)

    def runs(n: int) -> Column:
        starts = F.when(F.size("tokens") >= n, F.sequence(F.lit(1), F.size("tokens") - n + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice("tokens", i, n), " "))

    terms = F.array_distinct(F.concat(*[runs(n) for n in range(1, longest + 1)]))
    counts = tokens.select("lexicon", "rating", F.explode(terms).alias("term")).groupBy("lexicon", "term").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("average_rating"))
    strength = (F.col("average_rating") - F.col("mean")) * F.sqrt("reviews")
    new = counts.join(known, ["lexicon", "term"], "left_anti").join(F.broadcast(means), "lexicon").withColumn(
        "strength", strength).where("strength <> 0").withColumn(
        "side", F.when(F.col("strength") > 0, "positive").otherwise("negative"))
    order = Window.partitionBy("lexicon", "side").orderBy(F.desc(F.abs("strength")), "term")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "lexicon", "side", "rank", "term", "reviews", "average_rating", "strength")
