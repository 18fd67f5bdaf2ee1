"""Topic coherence: co-occurrence of a topic's top terms, measured by normalized pointwise mutual information (NPMI)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.text import tokens
from threadloom.operators.skew import LookupTable, lookup_join
from threadloom.operators.terms import count_terms, topic_sizes_from_counts, top_terms
from threadloom.runtime import checkpoint, repartition_if_small


def compute_topic_coherence(
    posts: DataFrame, stop_words: DataFrame, count: int = 10
) -> DataFrame:
    """Return ``(topic, terms, unseen_pairs, coherence)`` for every topic of the labelled posts, including noise.

    Each pair of a topic's top ``count`` terms has an NPMI from -1, if no title in any topic contains both, to 1, if
    they always co-occur. ``coherence`` is the mean over the topic's pairs, or null if it has none.
    """
    term_counts = count_terms(posts, stop_words)
    topic_terms = checkpoint(
        top_terms(term_counts, count)
        .groupBy("topic")
        .agg(F.collect_list("term").alias("terms"))
    )
    topic_pairs = _explode_term_pairs(topic_terms)

    title_tokens = repartition_if_small(posts.select("num", "title")).select(
        "num", F.explode(tokens(F.col("title"))).alias("term")
    )
    vocabulary = topic_terms.select(F.explode("terms").alias("term")).distinct()
    title_terms = (
        lookup_join(title_tokens, vocabulary, "term", ["num"])
        .groupBy("num")
        .agg(F.collect_set("term").alias("terms"))
    )
    title_pairs = lookup_join(
        _explode_term_pairs(title_terms),
        topic_pairs.select("a", "b").distinct(),
        ["a", "b"],
        ["num"],
    )
    cooccurrences = LookupTable.of(
        title_pairs.groupBy("a", "b").agg(F.count("*").alias("both"))
    )
    doc_frequencies = LookupTable.of(
        cooccurrences.rows.filter("a = b").select("a", "both")
    )

    pairs = cooccurrences.join_to(
        topic_pairs.filter("a < b"), ["a", "b"], ["topic"], "left"
    )
    for term_col in "ab":
        pairs = doc_frequencies.renamed(term_col, f"with_{term_col}").join_to(
            pairs, term_col, ["topic"]
        )
    post_count = topic_sizes_from_counts(term_counts).agg(F.sum("size")).scalar()
    pair_count = F.col("both")
    npmi = F.ln(pair_count / F.col("with_a") * post_count / F.col("with_b")) / F.ln(
        post_count / pair_count
    )
    scored = pairs.withColumn(
        "score",
        F.when(pair_count.isNull(), -1.0)
        .when(pair_count == post_count, 1.0)
        .otherwise(npmi),
    )
    topic_scores = scored.groupBy("topic").agg(
        F.count_if(pair_count.isNull()).alias("unseen"),
        F.avg("score").alias("coherence"),
    )
    return (
        topic_sizes_from_counts(term_counts)
        .join(topic_terms, "topic", "left")
        .join(topic_scores, "topic", "left")
        .select(
            "topic",
            F.coalesce(F.array_size("terms"), F.lit(0)).alias("terms"),
            F.coalesce("unseen", F.lit(0)).cast("int").alias("unseen_pairs"),
            "coherence",
        )
    )


def _explode_term_pairs(df: DataFrame) -> DataFrame:
    """Explode ``terms`` into one row per pair ``a <= b``. Self-pairs are included to count document frequencies."""
    return (
        df.withColumn("a", F.explode("terms"))
        .withColumn("b", F.explode("terms"))
        .filter("a <= b")
        .drop("terms")
    )
