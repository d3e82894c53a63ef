"""Discover recurring themes in social posts that span the fixed complaint categories.

A theme is a phrase, such as `keeps failing` or `listed twice`, that

- occurs in enough posts and neither begins nor ends with a stop word,
- is cohesive: the rarer of its first and last words mostly occurs as part of it,
- spans categories, so that it is not just a proxy for one of them, and
- is not merely a fragment of a longer theme.

All four criteria are count-based, so the themes are deterministic and need no manual labelling.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    col,
    explode,
    expr,
    substring_index,
)

from caredesk.feeds import SOCIAL
from caredesk.learning.posts import get_current_posts, extract_ngrams
from caredesk.sources.tables import read_feed
from caredesk.storage.scratch import materialize

MAX_WORDS = 4
MIN_COHESION = 0.5
# Maximum total variation distance between a phrase's category distribution and that of all posts.
MAX_CATEGORY_BIAS = 0.5
FRAGMENT_SHARE = 0.8

# Extra stop words: openers and time references that say nothing about a post's subject.
FILLER_WORDS = (
    "hello",
    "hi",
    "dear",
    "please",
    "honestly",
    "today",
    "yesterday",
    "since",
)
NEGATIONS = ("no", "not")

# Sentinel phrase added to every post, so that totals are computed in the same pass.
_ALL_POSTS_KEY = ""


def count_phrase_usage(posts: DataFrame) -> DataFrame:
    """Count the `posts` that contain each word or phrase, per category and week."""
    stop_words = {*StopWordsRemover.loadDefaultStopWords("english"), *FILLER_WORDS} - {
        *NEGATIONS
    }
    phrases = array_append(
        array_distinct(extract_ngrams("text", MAX_WORDS)), _ALL_POSTS_KEY
    )
    first_word, last_word = (substring_index("phrase", " ", index) for index in (1, -1))
    return (
        posts.withColumn("week_start", expr("trunc(DATE(request_date), 'week')"))
        .select("category", "week_start", explode(phrases).alias("phrase"))
        .where(~first_word.isin(*stop_words) & ~last_word.isin(*stop_words))
        .groupBy("phrase", "category", "week_start")
        .agg(expr("count(1) AS posts"))
    )


def find_themes(phrase_counts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Return the phrases that qualify as themes, as `(theme, theme_posts, categories)`."""
    by_category = phrase_counts.groupBy(
        "phrase", expr("coalesce(category, '') AS category")
    ).agg(expr("sum(posts) AS in_category"))
    totals = by_category.groupBy("phrase").agg(expr("sum(in_category) AS posts"))
    frequent = totals.where(col("posts") >= min_posts)
    shares = by_category.join(frequent, "phrase").withColumn(
        "share", expr("in_category / posts")
    )
    baseline = shares.where(col("phrase") == _ALL_POSTS_KEY).selectExpr(
        "category", "share AS usual"
    )
    cross_category_phrases = (
        shares.where("contains(phrase, ' ')")
        .join(baseline, "category")
        .groupBy("phrase", "posts")
        .agg(
            expr("count_if(category <> '') AS categories"),
            expr("sum(greatest(share - usual, 0)) AS bias"),
        )
        .where(col("bias") <= MAX_CATEGORY_BIAS)
    )
    boundary_words = (
        "array(substring_index(phrase, ' ', 1), substring_index(phrase, ' ', -1))"
    )
    candidates = materialize(
        cross_category_phrases.withColumn("word", expr(f"explode({boundary_words})"))
        .join(frequent.toDF("word", "word_posts"), "word")
        .where(f"posts >= {MIN_COHESION} * word_posts")
        .selectExpr("phrase AS theme", "posts AS theme_posts", "categories")
        .distinct()
    )
    fragments = candidates.select(
        explode(array_remove(extract_ngrams("theme", MAX_WORDS), col("theme"))).alias(
            "fragment"
        ),
        expr("theme_posts AS whole_posts"),
    )
    is_fragment = expr(
        f"theme = fragment AND whole_posts >= {FRAGMENT_SHARE} * theme_posts"
    )
    return candidates.join(fragments, is_fragment, "left_anti")


def compute_weekly_volume(phrase_counts: DataFrame, themes: DataFrame) -> DataFrame:
    """Compute each theme's weekly post count and share of all posts. Weeks start on Monday."""
    dated_counts = phrase_counts.where("week_start IS NOT NULL").withColumnRenamed(
        "phrase", "theme"
    )
    weekly_totals = (
        dated_counts.where(col("theme") == _ALL_POSTS_KEY)
        .groupBy("week_start")
        .agg(expr("sum(posts) AS week_posts"))
    )
    return (
        dated_counts.join(themes, "theme")
        .groupBy(*themes.columns, "week_start")
        .agg(expr("sum(posts) AS posts"))
        .join(weekly_totals, "week_start")
        .selectExpr(
            *themes.columns,
            "week_start",
            "posts",
            "posts / week_posts AS share_of_week",
        )
    )


def post_theme_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring themes in social posts and report their weekly volume."""
    phrase_counts = materialize(
        count_phrase_usage(get_current_posts(read_feed(spark, data_dir, SOCIAL)))
    )
    return compute_weekly_volume(phrase_counts, find_themes(phrase_counts))
