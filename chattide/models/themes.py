"""Chat topic modelling using latent Dirichlet allocation (LDA), with sessions as documents."""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattide.functions.text import words
from chattide.operators.joins import lookup
from chattide.sources.tables import read_sessions, read_texts
from chattide.workspace import materialize, materialize_with_metric

# Hashing words into a fixed number of buckets bounds the model and feature vector sizes.
NUM_HASH_BUCKETS = 2**14
WORDS_PER_THEME = 8

# Stop words are too frequent to distinguish topics. A word qualifies if its count exceeds this
# share of the total plus a margin, which prevents false positives on small datasets.
_STOP_WORD_SHARE = 0.004
_STOP_WORD_COUNT_MARGIN = 25
_SESSIONS_PER_TASK = 50_000
_MAX_ITERATIONS = 20
# Pseudocount per topic and hash bucket; many buckets may be empty.
_WORD_PRIOR = 0.05


def _count_words(sessions: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the messages containing each word per known session, ignoring URLs and mentions."""
    cleaned_text = F.regexp_replace("text_message", r"(?i)https?://\S+|@\S+", " ")
    return (
        lookup(messages, sessions.select("stream_id"), ["stream_id"], "left_semi")
        .select(
            "stream_id", F.explode(F.array_distinct(words(cleaned_text))).alias("word")
        )
        .groupBy("stream_id", "word")
        .count()
    )


def _remove_stop_words(word_counts: DataFrame, total_count: int) -> DataFrame:
    """Drop stop words, then add each word's hash (`code`) and its HashingTF bucket (`slot`)."""
    word_totals = word_counts.groupBy("word").agg(F.sum("count").alias("uses"))
    # Safe to broadcast: fewer than 1 / _STOP_WORD_SHARE words can exceed the threshold.
    stop_words = F.broadcast(
        word_totals.filter(
            F.col("uses") > _STOP_WORD_SHARE * total_count + _STOP_WORD_COUNT_MARGIN
        )
    )
    hashed_counts = word_counts.join(stop_words, "word", "left_anti").withColumn(
        "code", F.hash("word")
    )
    return materialize(
        hashed_counts.withColumn(
            "slot", F.pmod(F.hash("code"), F.lit(NUM_HASH_BUCKETS))
        )
    )


def _top_words(
    model: LDAModel, hashed_counts: DataFrame, distributions: DataFrame
) -> list[list[str]]:
    """Map each topic's top hash buckets to the words with the highest topic-weighted counts."""
    top_buckets = [
        row.termIndices
        for row in sorted(model.describeTopics(WORDS_PER_THEME).collect())
    ]
    candidates = hashed_counts.filter(
        F.col("slot").isin([bucket for buckets in top_buckets for bucket in buckets])
    )
    best_words = (
        candidates.join(distributions, "stream_id")
        .select("slot", "word", "count", F.posexplode("mix").alias("theme", "weight"))
        .groupBy("theme", "slot", "word")
        .agg(F.round(-F.sum(F.col("weight") * F.col("count")), 6).alias("rarity"))
        .groupBy("theme", "slot")
        .agg(F.min(F.struct("rarity", "word"))["word"])
    )
    word_lookup = {
        (topic, bucket): word for topic, bucket, word in best_words.collect()
    }
    return [
        [
            word_lookup[topic, bucket]
            for bucket in buckets
            if (topic, bucket) in word_lookup
        ]
        for topic, buckets in enumerate(top_buckets)
    ]


def compute_theme_distributions(
    sessions: DataFrame, messages: DataFrame, themes: int
) -> DataFrame:
    """Return one row per session and topic, with the topic's `weight` and top words.

    Weights sum to 1 per session; sessions with no informative words use the prior distribution.
    Every training iteration reads all sessions. Counts are log-scaled so that a copy-pasted
    message or a very large session does not become its own topic.
    """
    word_counts, total_count = materialize_with_metric(
        _count_words(sessions, messages.select("stream_id", "text_message")),
        F.sum("count"),
    )
    hashed_counts = _remove_stop_words(word_counts, total_count or 0)
    repeated_hashes = F.array_repeat(
        F.min("code"), (F.log2(F.sum("count")) + 1).cast("int")
    )
    documents, num_documents = materialize_with_metric(
        hashed_counts.groupBy("stream_id", "slot")
        .agg(repeated_hashes.alias("codes"))
        .groupBy("stream_id")
        .agg(F.flatten(F.collect_list("codes")).alias("codes")),
        F.count("*"),
    )
    topic_weights = F.lit([1 / themes] * themes)
    top_words = [[]] * themes
    if num_documents:
        # LDA draws random numbers per partition, so partitioning must depend only on the data.
        num_partitions = 8 + num_documents // _SESSIONS_PER_TASK
        vectors = HashingTF(
            numFeatures=NUM_HASH_BUCKETS, inputCol="codes", outputCol="features"
        ).transform(
            documents.repartition(num_partitions, "stream_id").sortWithinPartitions(
                "stream_id"
            )
        )
        full_batch_params = {
            "maxIter": _MAX_ITERATIONS,
            "subsamplingRate": 1.0,
            "learningOffset": 1.0,
        }
        model = LDA(
            k=themes, seed=1, topicConcentration=_WORD_PRIOR, **full_batch_params
        ).fit(vectors)
        inferred_weights = vector_to_array("topicDistribution").alias("mix")
        distributions = materialize(
            model.transform(vectors).select("stream_id", inferred_weights)
        )
        sessions = sessions.join(distributions, "stream_id", "left")
        prior = model.estimatedDocConcentration().toArray()
        topic_weights = F.coalesce("mix", F.lit((prior / prior.sum()).tolist()))
        top_words = _top_words(model, hashed_counts, distributions)
    return sessions.select(
        "stream_id", "channel_id", F.posexplode(topic_weights)
    ).select(
        "stream_id",
        "channel_id",
        F.col("pos").alias("topic_id"),
        F.round("col", 8).alias("weight"),
        F.get(F.lit(top_words).cast("array<array<string>>"), "pos").alias("top_words"),
    )


def session_chat_topics(
    spark: SparkSession, data_dir: str, themes: int = 8
) -> DataFrame:
    """Fit a topic model on chat messages and return each session's topic distribution."""
    return compute_theme_distributions(
        read_sessions(spark, data_dir), read_texts(spark, data_dir), themes
    )
