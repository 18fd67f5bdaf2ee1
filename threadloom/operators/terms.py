"""Per-topic TF-IDF, treating all titles of a topic as one document.

With K topics, a term that occurs ``tf`` times in a topic and in ``df`` topics overall has the weight
``tf * (ln((1 + K) / (1 + df)) + 1)``. Its score is that weight divided by the L2 norm of the topic's weights.
Noise is treated as a regular topic. Titles are tokenized individually, so a topic's text is never concatenated.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom import schemas
from threadloom.functions.numbers import floor_div
from threadloom.functions.text import tokens
from threadloom.operators.numbering import number_rows
from threadloom.operators.skew import LookupTable, lookup_join, top_per_group
from threadloom.runtime import checkpoint, repartition_if_small
from threadloom.settings import TOP_TERMS


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words in a ``word`` column, for studies without a custom list."""
    return spark.range(1).select(
        F.explode(F.lit(StopWordsRemover.loadDefaultStopWords("english"))).alias("word")
    )


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read stop words from a ``.txt`` file, or otherwise from a Parquet table with a ``word`` column."""
    if not path.endswith(".txt"):
        return spark.read.schema(schemas.STOP_WORDS).parquet(path)
    return (
        spark.read.text(path)
        .select(
            F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"\S+"), 0)).alias(
                "word"
            )
        )
        .distinct()
    )


def remove_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop the rows whose ``term`` appears in the ``word`` column of ``stop_words``."""
    return terms.join(
        LookupTable.of(stop_words).join_side(),
        F.col("term") == F.col("word"),
        "left_anti",
    )


def explode_terms(posts: DataFrame) -> DataFrame:
    """Return one ``(topic, term)`` row per title token, plus one row with a null term per post."""
    terms = F.array_append(tokens(F.col("title")), F.lit(None).cast("string"))
    return repartition_if_small(posts.select("topic", "title")).select(
        "topic", F.explode(terms).alias("term")
    )


def count_terms(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Compute ``(topic, term, tf)`` in one pass over the posts. The row with a null term holds the topic's size.

    These counts are the input to :func:`tfidf_matrix`, :func:`top_terms` and :func:`describe_topics`.
    """
    term_counts = (
        explode_terms(posts).groupBy("topic", "term").agg(F.count("*").alias("tf"))
    )
    return checkpoint(remove_stop_words(term_counts, stop_words))


def topic_sizes_from_counts(term_counts: DataFrame) -> DataFrame:
    """Extract ``(topic, size)`` from the output of :func:`count_terms`."""
    return term_counts.filter(F.col("term").isNull()).select(
        "topic", F.col("tf").alias("size")
    )


def tfidf_matrix(term_counts: DataFrame) -> DataFrame:
    """Build the sparse topic-term matrix. ``term_index`` is the 0-based vocabulary index in code point order."""
    weights = _with_tfidf_weights(
        term_counts,
        number_rows(_build_vocabulary(term_counts), ["term"], "term_index", start=0),
    )
    return lookup_join(weights, _l2_norms(weights), "topic", ["term"]).select(
        "topic",
        "term",
        "term_index",
        "tf",
        "df",
        (F.col("weight") / F.col("length")).alias("score"),
    )


def top_terms(term_counts: DataFrame, count: int = TOP_TERMS) -> DataFrame:
    """Return each topic's top terms as ``(topic, rank, term, score)``, breaking ties in code point order."""
    weights = checkpoint(
        _with_tfidf_weights(term_counts, _build_vocabulary(term_counts)).select(
            "topic", "term", "weight"
        )
    )
    top_weights = top_per_group(weights, ["topic"], [F.desc("weight"), "term"], count)
    return top_weights.join(_l2_norms(weights), "topic").select(
        "topic", "rank", "term", (F.col("weight") / F.col("length")).alias("score")
    )


def describe_topics(term_counts: DataFrame, count: int = TOP_TERMS) -> DataFrame:
    """Return :func:`top_terms` with each topic's ``size``. A topic without terms gets a single row with rank 0."""
    summary = topic_sizes_from_counts(term_counts).join(
        top_terms(term_counts, count), "topic", "left"
    )
    return summary.select(
        "topic", F.coalesce("rank", F.lit(0)).alias("rank"), "size", "term", "score"
    )


def summarize_topics(
    posts: DataFrame, stop_words: DataFrame, count: int = TOP_TERMS
) -> DataFrame:
    """Compute each topic's size and top TF-IDF terms directly from labelled posts."""
    return describe_topics(count_terms(posts, stop_words), count)


def estimate_frequent_terms(
    posts: DataFrame, stop_words: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Estimate each topic's most frequent terms from one small mergeable sketch per topic.

    Every term with a relative frequency of at least ``min_support`` in its topic is reported, and none below half that.
    """
    occurrences = remove_stop_words(
        explode_terms(posts).filter(F.col("term").isNotNull()), stop_words
    )
    # A sketch that tracks n terms has an error below 3 / n of the total count, which here is min_support / 4.
    sketch = F.call_function(
        "approx_top_k",
        F.col("term"),
        F.lit(math.ceil(2 / min_support)),
        F.lit(math.ceil(12 / min_support)),
    )
    return (
        occurrences.groupBy("topic")
        .agg(sketch.alias("top"), F.count("*").alias("total"))
        .select("topic", F.inline("top").alias("term", "occurrences"), "total")
        .filter(F.col("occurrences") >= F.col("total") * (0.75 * min_support))
    )


def build_topic_documents(posts: DataFrame, bucket_width: int = 100_000) -> DataFrame:
    """Concatenate each topic's titles with commas in ``num`` order, one row per ``num`` range of ``bucket_width``."""
    titles = F.sort_array(F.collect_list(F.struct("num", "title")))["title"]
    return posts.groupBy(
        "topic", floor_div(F.col("num"), bucket_width).alias("piece")
    ).agg(
        F.count("title").alias("titles"),
        F.when(F.count("title") > 0, F.array_join(titles, ",")).alias("document"),
    )


def _build_vocabulary(term_counts: DataFrame) -> DataFrame:
    return (
        term_counts.filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )


def _with_tfidf_weights(term_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the TF-IDF ``weight`` column. Join skew is bounded because each term has at most one row per topic."""
    num_topics = topic_sizes_from_counts(term_counts).agg(F.count("*")).scalar()
    idf = F.ln((num_topics + 1) / (F.col("df") + 1)) + 1
    return term_counts.join(vocabulary, "term").withColumn("weight", F.col("tf") * idf)


def _l2_norms(weights: DataFrame) -> DataFrame:
    """Compute each topic's L2 norm, summing as decimals so that the result does not depend on row order."""
    squares = (F.col("weight") * F.col("weight")).cast("decimal(38,12)")
    return weights.groupBy("topic").agg(F.sqrt(F.sum(squares)).alias("length"))
