"""Preprocess social complaint text for the text models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from caredesk.feeds import SOCIAL
from caredesk.functions.parsing import read_time
from caredesk.functions.text import normalize_text
from caredesk.models.current import get_current_rows

# A run of letters, digits and apostrophes in any script, or a single symbol such as an emoji.
_WORD_PATTERN = r"(?:[\p{L}\p{M}\p{N}\x27]++|\p{So})"


def get_current_posts(social_rows: DataFrame) -> DataFrame:
    """Return current social complaints with non-blank text, normalizing text and category."""
    return (
        get_current_rows(social_rows, SOCIAL)
        .where("trim(post_text) <> ''")
        .select(
            "complaint_id",
            read_time("request_date").alias("request_date"),
            normalize_text("complaint_category").alias("category"),
            normalize_text("post_text").alias("text"),
        )
    )


def extract_ngrams(text_col: str, max_words: int) -> Column:
    """Extract all n-grams of up to `max_words` words that do not span punctuation."""
    patterns = (
        rf"(?=({_WORD_PATTERN}(?: {_WORD_PATTERN}){{{extra_words}}})){_WORD_PATTERN}"
        for extra_words in range(max_words)
    )
    ngrams_sql = ", ".join(
        f"regexp_extract_all({text_col}, r'{pattern}', 1)" for pattern in patterns
    )
    return expr(f"concat({ngrams_sql})")
