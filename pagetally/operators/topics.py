"""Pages grouped by the words they use, and the words that mark a group."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Words share this many places when pages are compared, which bounds the size of the model.
PLACES = 1 << 15


def with_topics(pages: DataFrame, topics: int, seed: int = 1) -> DataFrame:
    """Add ``topic``, the number of the group of pages that use similar ``words``.

    Words count by their rarity, and long pages no more than short ones. There
    are at most ``topics`` groups. Groups may differ a little when the same
    pages are stored in another order.
    """
    if not pages.take(1):
        return pages.withColumn("topic", F.lit(0))
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="_held", numFeatures=PLACES, binary=True),
        IDF(inputCol="_held", outputCol="_weighted", minDocFreq=2),
        Normalizer(inputCol="_weighted", outputCol="_features"),
        # Solving by blocks fails where fewer different pages than topics exist.
        KMeans(featuresCol="_features", predictionCol="topic", k=topics, seed=seed, solver="row"),
    ]).fit(pages)
    return model.transform(pages).drop("_held", "_weighted", "_features")


def marking_words(counts: DataFrame, group: list[str], most: int) -> DataFrame:
    """The ``most`` words that set each group apart, strongest first: ``group, words``.

    ``counts`` has, for each word of a group, the group's pages with the word and
    in all (``word_pages, pages``), and the same for all groups together
    (``all_word_pages, all_pages``). A word is strong if much of the group uses
    it, and more of the group than of the rest.
    """
    here = F.col("word_pages") / F.col("pages")
    ranked = counts.withColumn("strength", here * F.ln(here * F.col("all_pages") / F.col("all_word_pages")))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("strength"), "word"))
    best = ranked.where("strength > 0").withColumn("place", place).where(F.col("place") <= most)
    return best.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("words"))
