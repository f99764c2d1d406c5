"""Topic modeling of inbound free-text messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticktrail.functions.times import week_start
from ticktrail.operators.clean import dated_messages
from ticktrail.operators.duplicates import has_text
from ticktrail.session import cached
from ticktrail.workspace import materialize

# Message types whose content the user selected rather than typed.
_NON_FREE_TEXT_TYPES = ("button", "interactive", "reaction", "sticker")

# Scripts written without spaces are tokenized into overlapping character bigrams.
_UNSPACED_SCRIPT_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
_BIGRAM_PATTERN = f"(?=({_UNSPACED_SCRIPT_PATTERN}{{2}}))"
_WORD_PATTERN = rf"[\p{{L}}&&[^{_UNSPACED_SCRIPT_PATTERN}]][\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_PATTERN}]]++"
_WORDS_PER_LABEL = 6
_TRAINING_ITERATIONS = 20

# Minimum weight for a topic other than a message's main topic to count as a mention.
_MENTION_WEIGHT = 0.2


def _tokenize_free_text(messages: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Tokenize inbound free text into a possibly empty array of distinct non-stop ``words``."""
    is_canned = F.coalesce(
        F.col("message_type").isin(*_NON_FREE_TEXT_TYPES), F.lit(False)
    )
    free_text = dated_messages(
        messages.filter("direction = 'inbound'").filter(~is_canned & has_text())
    )
    text = F.lower("content")
    tokens = F.concat(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        F.regexp_extract_all(text, F.lit(_BIGRAM_PATTERN), 1),
    )
    words = F.array_sort(
        F.array_except(tokens, F.split(F.lit(" ".join(stop_words)), " "))
    )
    return free_text.select(
        "id", "uuid", "masked_from_addr", "inserted_at", words.alias("words")
    )


def _hash_word(word: Column, num_features: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(num_features)).cast("string")


def _used_features(corpus: DataFrame, num_features: int) -> list[str]:
    """Return the hash buckets in use, most frequent first. Unused ones would dilute the topics."""
    words = corpus.select(F.explode("words").alias("word"))
    buckets = words.groupBy(_hash_word(F.col("word"), num_features)).agg(
        -F.count("*"), F.min("word")
    )
    return [row[0] for row in sorted(buckets.collect(), key=lambda row: row[1:])]


def _topic_labels(documents: DataFrame, topics: int) -> list[str]:
    """Label each topic with the most frequent words in documents that have it as ``main`` topic."""
    counts = (
        documents.select("main", F.explode("words").alias("word"))
        .groupBy("main", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("main").orderBy(F.desc("count"), "word")
    )
    top_words = counts.select("main", rank.alias("place"), "word").filter(
        F.col("place") <= _WORDS_PER_LABEL
    )
    ranked = sorted(top_words.collect())
    return [
        ", ".join(row.word for row in ranked if row.main == topic)
        for topic in range(topics)
    ]


def assign_topics(
    messages: DataFrame,
    topics: int = 8,
    num_features: int = 1 << 16,
    stop_words: Sequence[str] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Return one row per inbound free-text message and ``topic``, flagging one with ``is_main``.

    The latent Dirichlet allocation (LDA) model is trained on deduplicated texts, so a forwarded
    message does not become a topic by repetition. The vocabulary is not truncated: words are hashed
    into ``num_features`` buckets, and the corpus is split into ``num_partitions`` partitions.
    A message with no content words gets a null topic. Topics are labelled with their
    ``top_words``. ``stop_words`` defaults to the English list.
    """
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    tokenized = materialize(_tokenize_free_text(messages, stop_words), "free-text")
    message_columns = [name for name in tokenized.columns if name != "words"]
    lda = LDA(
        k=topics,
        seed=1,
        maxIter=_TRAINING_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
    )

    def vectorize(df: DataFrame) -> DataFrame:
        hashed = F.transform("words", lambda word: _hash_word(word, num_features))
        return vectorizer.transform(df.withColumn("hashed", hashed))

    def with_topic_distribution(df: DataFrame) -> DataFrame:
        scored = model.transform(vectorize(df))
        scored = scored.withColumn("mix", vector_to_array(F.col("topicDistribution")))
        return scored.selectExpr("*", "array_position(mix, array_max(mix)) - 1 AS main")

    # Deterministic partitioning and ordering give each document the same random draws in every run.
    corpus = tokenized.select("words").filter(F.size("words") > 0).distinct()
    corpus = corpus.repartition(num_partitions, "words").sortWithinPartitions("words")
    with cached(corpus):
        if not (vocabulary := _used_features(corpus, num_features)):
            null_topic_exprs = [
                "int(NULL) AS topic",
                "true AS is_main",
                "string(NULL) AS top_words",
            ]
            return tokenized.selectExpr(*message_columns, *null_topic_exprs)
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "hashed", "features"
        )
        model = lda.fit(vectorize(corpus))
        labels = _topic_labels(with_topic_distribution(corpus), topics)

    weights = with_topic_distribution(tokenized).selectExpr(
        *message_columns, "main", "posexplode(mix) AS (at, weight)"
    )
    mentions = weights.filter(f"at = main OR weight >= {_MENTION_WEIGHT}").selectExpr(
        *message_columns, "if(weight > 0, at, NULL) AS topic", "at = main AS is_main"
    )
    return mentions.withColumn("top_words", F.get(F.lit(labels), "topic"))


def weekly_topic_volume(assignments: DataFrame) -> DataFrame:
    """Count main-topic ``messages``, all ``mentions`` and distinct ``users`` per week and topic.

    ``share`` of the weekly total and week-over-week ``weekly_change`` are based on ``messages``.
    """
    week = week_start("inserted_at").alias("week_start")
    volume = assignments.groupBy(week, "topic", "top_words").agg(
        F.count_if("is_main").alias("messages"),
        F.count("*").alias("mentions"),
        F.count_distinct("masked_from_addr").alias("users"),
    )
    weekly_total = F.sum("messages").over(Window.partitionBy("week_start"))
    topic_window = Window.partitionBy("topic").orderBy(F.unix_date("week_start"))
    previous_count = F.coalesce(
        F.sum("messages").over(topic_window.rangeBetween(-7, -7)), F.lit(0)
    )
    return volume.withColumns(
        {
            "share": F.col("messages") / weekly_total,
            "weekly_change": F.col("messages") - previous_count,
        }
    )
