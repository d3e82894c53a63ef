"""Tests for topic discovery, using synthetic posts generated from known topics."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from caredesk.learning import topics
from caredesk.storage.scratch import materialize
from tests.support import run_sql, write_tables

MONDAY = date(2025, 6, 2)
SUBJECT_SIZES = {"mast": 500, "bill": 200, "van": 90, "shop": 60, None: 150}
COMMON_WORDS = [f"any{letter}" for letter in "abcdefghijklmnop"]


def build_vocabulary(subject: str | None) -> list[str]:
    shared_words = ["queue"] if subject in ("van", "shop") else []
    return (
        [f"{subject}{letter}" for letter in "abcdefghijkl"] + shared_words
        if subject
        else COMMON_WORDS
    )


@pytest.fixture(scope="module")
def subjects() -> list[str | None]:
    return list(Counter(SUBJECT_SIZES).elements())


@pytest.fixture(scope="module")
def assigned(spark, subjects, tmp_path_factory):
    """Generate synthetic posts and return their topic assignments.

    `queue` is shared by two subjects; `weekend` occurs in all but is more frequent in one.
    """
    rng, posts = random.Random(3), []
    for post_id, subject in enumerate(subjects):
        words = rng.sample(build_vocabulary(subject), 4) + rng.sample(COMMON_WORDS, 4)
        words += ["weekend"] * (rng.random() < (0.6 if subject == "shop" else 0.15))
        week = 3 if subject == "shop" and post_id % 2 else post_id % 9
        request_date = str(MONDAY + timedelta(weeks=week, days=rng.randrange(7)))
        text = " and the ".join(rng.sample(words, len(words)))
        posts.append(
            {"post_id": post_id, "request_date": request_date, "post_text": text}
        )
    posts += [
        {"post_id": 5000 + n, "post_text": "share this chain letter now"}
        for n in range(500)
    ]
    posts += [
        {"post_id": -1, "post_text": None},
        {"post_id": -2, "post_text": "😡 ?! @masta", "request_date": "2025-02-30"},
        {
            "post_id": -3,
            "post_text": "vana vanb",
            "load_timestamp": datetime(2025, 1, 1),
        },
        *[{"post_id": -3, "post_text": "#BILLA, Billb and masta"}] * 2,
        {"post_id": -4, "post_text": "filler " * 5000 + "vana billa"},
        {"post_id": None, "post_text": "masta mastb"},
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("posts"), themed_posts_raw=posts)
    return materialize(topics.post_topics(spark, data_dir))


def get_topic_subject(topic: str | None) -> str | None:
    return topic and next(name for name in SUBJECT_SIZES if name in topic)


def test_imbalanced_topics_are_recovered_without_merging(assigned, subjects):
    topic_by_post_id = dict(assigned["post_id", "topic"].collect())
    assert len(set(topic_by_post_id.values()) - {None}) == 4
    assert [
        get_topic_subject(topic_by_post_id[post_id]) for post_id in range(len(subjects))
    ] == subjects


def test_reposts_have_no_topic_and_edge_case_posts_get_one_row_each(assigned):
    assert assigned.where("post_id >= 5000 AND topic IS NULL").count() == 500
    edge_case_rows = (
        assigned.where("post_id < 0 OR post_id IS NULL").sort("post_id").collect()
    )
    assert [
        (r.post_id, get_topic_subject(r.topic), r.topic_words, r.topic_share)
        for r in edge_case_rows
    ] == [
        (-4, "van", 1, 0.5),
        (-3, "bill", 2, 2 / 3),
        (-2, None, 0, None),
        (-1, None, 0, None),
    ]


def test_weekly_trend_counts_posts_and_flags_only_the_injected_spike(assigned):
    dated_rows = [row for row in assigned.collect() if row.week_start]
    posts_per_week = Counter(row.week_start for row in dated_rows)
    trend_rows = topics.compute_weekly_trend(assigned).collect()
    assert {(row.topic, row.week_start): row.posts for row in trend_rows} == Counter(
        (row.topic, row.week_start) for row in dated_rows if row.topic
    )
    assert all(
        row.share_of_week == row.posts / posts_per_week[row.week_start]
        for row in trend_rows
    )
    spikes = [
        (get_topic_subject(row.topic), row.week_start)
        for row in trend_rows
        if row.swells
    ]
    assert spikes == [("shop", MONDAY + timedelta(weeks=3))]


def test_sample_posts_are_distributed_across_topics(spark, sample_dir):
    topic_sizes = Counter(
        row.topic for row in topics.post_topics(spark, sample_dir).collect()
    )
    count_result = run_sql(
        sample_dir, "SELECT count(DISTINCT post_id) AS ids FROM themed_posts_raw"
    )
    assert topic_sizes.total() == count_result["ids"][0].as_py()
    assert len(topic_sizes) > 8 and max(topic_sizes.values()) < topic_sizes.total() / 4


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert topics.weekly_topic_trend(spark, empty_dir).isEmpty()
