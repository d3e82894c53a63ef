"""Discover topics in public posts by clustering co-occurring words.

While `themes` finds recurring phrases, this module finds subjects whose wording varies. The number
of topics is inferred from the data, and the result is deterministic.

1. Word pairs are counted within a sliding window, so the cost is linear in the text length.
   Duplicate texts count once.
2. A word's neighbourhood is the word itself and its most strongly associated words.
3. Words with enough shared nearest neighbours are linked (Jarvis and Patrick, 1973), and the
   connected components form the topics. A word common to two topics cannot overlap enough with
   both, so it does not merge them.
4. A post is assigned the topic with the most matching words. Ties go to the topic that appears
   first in the post.

Posts with null text or no words have no topic. Posts without a parseable date are excluded from
the weekly trend.
"""

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    inline,
    lit,
    log,
    lower,
    median,
    regexp_extract_all,
    size,
    split,
    sqrt,
    trunc,
)

from caredesk.functions.parsing import read_date
from caredesk.functions.text import normalize_text
from caredesk.operators.components import connected_components
from caredesk.operators.lookup import lookup_join
from caredesk.operators.versions import max_per_key, top_n_per_key
from caredesk.sources.tables import read_table
from caredesk.storage.scratch import materialize, materialize_with_metrics

TOPIC_NAME_WORDS = 3
# Weekly spike thresholds: post count, standard errors above expected, multiple of baseline share.
SWELL_POSTS = 5
SWELL_ERRORS = 3
SWELL_FACTOR = 1.5

# Three or more letters in any script, excluding @handles. Hashtags match without the `#`.
_WORD_PATTERN = r"(?<![@\p{L}\p{M}])[\p{L}\p{M}]{3,}+"


@dataclass(frozen=True)
class CooccurrenceConfig:
    """Thresholds for clustering words by co-occurrence.

    Two words are associated if they co-occur within `reach` words in at least `min_texts` texts,
    and that count is at least `min_lift` times the expected count and `min_errors` standard errors
    above it. A neighbourhood holds a word's top `neighbours` associations. Two words are linked if
    they share at least `min_agreement` of the larger neighbourhood and their lift is at least
    `min_bond` times the median lift of each neighbourhood. A topic needs at least `min_words` words.
    """

    reach: int = 5
    min_texts: int = 3
    min_lift: float = 1.5
    min_errors: float = 3.0
    neighbours: int = 10
    min_agreement: float = 0.6
    min_bond: float = 0.5
    min_words: int = 4


def tokenize_posts(rows: DataFrame) -> DataFrame:
    """Return each post's latest `category`, `week_start` and distinct `words`, minus stop words."""
    order_cols = ("load_timestamp", "complaint_category", "request_date", "post_text")
    latest_posts = max_per_key(
        rows.where("post_id IS NOT NULL"), ["post_id"], order_cols
    )
    words = regexp_extract_all(
        lower(coalesce("post_text", lit(""))), lit(_WORD_PATTERN), 0
    )
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return latest_posts.select(
        "post_id",
        normalize_text("complaint_category").alias("category"),
        trunc(read_date("request_date"), "week").alias("week_start"),
        array_except(words, stop_words).alias("words"),
    )


def find_topics(
    posts: DataFrame, config: CooccurrenceConfig = CooccurrenceConfig()
) -> DataFrame:
    """Cluster words into `(word, topic)` rows, naming each topic after its most frequent words."""
    associations = materialize(_find_strongest_associations(posts, config))
    neighbourhood = expr("array_append(collect_list(other), word) AS circle")
    words = materialize(
        associations.groupBy("word", "uses").agg(
            neighbourhood, median("lift").alias("bond")
        )
    )
    other_words = words.selectExpr(
        "word AS other", "circle AS theirs", "bond AS their_bond"
    )
    overlap_sql = (
        "size(array_intersect(circle, theirs)) / greatest(size(circle), size(theirs))"
    )
    edges = (
        lookup_join(associations, other_words, "other", spread_by=["word"], how="inner")
        .join(words, "word")
        .where(expr(overlap_sql) >= config.min_agreement)
        .where(col("lift") >= config.min_bond * greatest("bond", "their_bond"))
    )
    components = connected_components(edges.selectExpr("word AS a", "other AS b"))
    members = materialize(
        words.join(components.toDF("word", "root"), "word", "left").selectExpr(
            "word", "uses", "coalesce(root, word) AS root"
        )
    )
    top_n = max(config.min_words, TOPIC_NAME_WORDS)
    topic_names = (
        top_n_per_key(members, ["root"], [desc("uses"), "word"], top_n, "place")
        .groupBy("root")
        .agg(expr("sort_array(collect_list(struct(place, word))).word AS leading"))
        .where(size("leading") >= config.min_words)
        .select(
            "root",
            array_join(F.slice("leading", 1, TOPIC_NAME_WORDS), ", ").alias("topic"),
        )
    )
    return lookup_join(
        members, materialize(topic_names), "root", ["word"], "inner"
    ).select("word", "topic")


def assign_topics(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """Assign each post a `topic`, with its `topic_words` count and share of all matched words."""
    post_words = posts.selectExpr("post_id", "posexplode(words) AS (at, word)")
    best_matches = (
        lookup_join(
            post_words, materialize(topics), "word", spread_by=["post_id"], how="inner"
        )
        .groupBy("post_id", "topic")
        .agg(expr("count(1) AS hits"), expr("min(at) AS first_at"))
        .groupBy("post_id")
        .agg(
            expr("max_by(topic, (hits, -first_at)) AS topic"),
            expr("max(hits) AS topic_words"),
            expr("max(hits) / sum(hits) AS topic_share"),
        )
    )
    return (
        posts.drop("words")
        .join(best_matches, "post_id", "left")
        .fillna(0, ["topic_words"])
    )


def compute_weekly_trend(assignments: DataFrame) -> DataFrame:
    """Compute the post count, share and spike flag for each topic and week that has posts."""
    dated_posts = assignments.where("week_start IS NOT NULL")
    counts, totals = materialize_with_metrics(
        dated_posts.groupBy("topic", "week_start").agg(expr("count(1) AS posts")),
        posts=F.sum("posts"),
    )
    weekly_total = F.sum("posts").over(Window.partitionBy("week_start"))
    baseline_share = F.sum("posts").over(Window.partitionBy("topic")) / (
        totals["posts"] or 1
    )
    expected = weekly_total * baseline_share
    noise_threshold = expected + SWELL_ERRORS * sqrt(expected * (1 - baseline_share))
    spike_threshold = greatest(
        lit(SWELL_POSTS), noise_threshold, SWELL_FACTOR * expected
    )
    return counts.select(
        "*",
        (col("posts") / weekly_total).alias("share_of_week"),
        baseline_share.alias("usual_share"),
        (col("posts") >= spike_threshold).alias("swells"),
    ).where("topic IS NOT NULL")


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics in public posts and assign each post its best match, if any."""
    posts = materialize(tokenize_posts(read_table(spark, data_dir, "themed_posts_raw")))
    return assign_topics(posts, find_topics(posts))


def weekly_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly volume of public posts per topic and flag spikes."""
    return compute_weekly_trend(post_topics(spark, data_dir))


def _find_strongest_associations(
    posts: DataFrame, config: CooccurrenceConfig
) -> DataFrame:
    """Return each `word`, its pair count (`uses`), nearest neighbours (`other`) and their `lift`.

    Ranking uses normalized pointwise mutual information (NPMI), which does not favour rare words.
    """
    pairs_sql = f"""flatten(transform(words, (one, at) -> transform(
        slice(words, at + 2, {config.reach:d}),
        next -> named_struct('a', least(one, next), 'b', greatest(one, next)))))"""
    cooccurrences = posts.select("words").distinct().select(inline(expr(pairs_sql)))
    pair_counts, totals = materialize_with_metrics(
        cooccurrences.groupBy("a", "b").count(), pairs=F.sum("count")
    )
    total = 2.0 * (totals["pairs"] or 1)
    pairs = pair_counts.selectExpr(
        "stack(2, a, b, b, a) AS (word, other)", "count AS texts"
    )
    marginals = materialize(pairs.groupBy("word").agg(F.sum("texts").alias("uses")))

    frequent_pairs = pairs.where(col("texts") >= config.min_texts)
    with_word_marginal = lookup_join(
        frequent_pairs, marginals, "word", spread_by=["other"], how="inner"
    )
    pair_stats = lookup_join(
        with_word_marginal,
        marginals.toDF("other", "other_uses"),
        "other",
        ["word"],
        "inner",
    )
    observed = col("texts")
    expected = col("uses") / total * col("other_uses")
    noise_threshold = expected + config.min_errors * sqrt(expected)
    significant_pairs = pair_stats.where(
        observed >= greatest(noise_threshold, config.min_lift * expected)
    )
    npmi = log(observed / expected) / log(total / observed)
    top_pairs = top_n_per_key(
        significant_pairs, ["word"], [npmi.desc(), "other"], config.neighbours, "place"
    )
    return top_pairs.select(
        "word", "uses", "other", (observed / expected).alias("lift")
    )
