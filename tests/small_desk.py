"""Synthetic source data for a small support desk, with manually calculated expected reports."""

import json
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from caredesk.feeds import SOCIAL, WEB_FORMS
from caredesk.plans.refresh import Sources
from caredesk.sources.bucket import FolderBucket
from caredesk.sources.database import ExportedDatabase
from tests.support import write_objects, write_tables

CALL_HEADER = (
    ",call ID,customeR iD,COMPLAINT_catego ry,agent ID,call_start_time,call_end_time\n"
)
SOCIAL_MEDIA_POSTS = [
    (
        "X1",
        "C1",
        "SLOW data",
        2,
        "2025-11-20 10:00",
        "2025-11-21 10:59",
        "Backlog",
        "forum",
    ),
    ("S2", "C9", "roaming", 9.0, "2025-11-20 15:00", "", "Resolved", "forum"),
]
FORMS = [
    ("X1", "C2", "roaming", "2", "2025-11-20 10:59", "2025-11-21 11:00"),
    ("W2", "C1", "roaming", "2.0", "not a date", "2025-11-21 09:00"),
    ("W3", "C1", "roaming", "1", "2025-11-21 12:00", "2025-11-21 08:00"),
]
SOURCE_OBJECTS = {
    "agents/agents.csv": "iD,NamE,experience,state\n1,ann LEE,Mid,NA\n2,bo-ra kim\n3,idle,,\n",
    "customers/all.csv": (
        "customer_id,name,email,DATE of biRTH,signup_date,source_file\n"
        "C1,cy LUND,Cy@X.test,2000-12-31,2025-06-04,own\n"
        "C2,di,di@x.test,NA,2025-06-05,own\n"
    ),
    "call logs/a/day+1.csv": CALL_HEADER
    + "0,K1,C1,SLOW data,1.0,2025-11-20 10:59,1763636460\n",
    "call logs/b/day+1.csv": CALL_HEADER
    + "1,K2,C2,,1,2025-11-20 12:00,2025-11-20 12:59\n",
    "call logs/broken.csv": CALL_HEADER + '2,K3,"C1\n',
    "call logs/nothing.csv": "",
    "social_medias/posts.json": json.dumps(
        [dict(zip(SOCIAL.source_keys.values(), post)) for post in SOCIAL_MEDIA_POSTS]
    ),
}

EXPECTED_DAILY_REPORT = [
    (datetime(2025, 11, 20), "call_center", 2, 2, 0.5, 0),
    (datetime(2025, 11, 20), "social_media", 2, 1, 24.0, 1),
    (datetime(2025, 11, 20), "website", 1, 1, 25.0, 0),
    (datetime(2025, 11, 21), "website", 1, 1, -4.0, 0),
    (None, "website", 1, 1, None, 0),
]
EXPECTED_AGENT_REPORT = [
    (1, "Ann Lee", "Mid", "NA", 3, 3, -1.0, 3),
    (2, "Bo-Ra Kim", "", "", 3, 3, 24.5, 1),
    (9, None, None, None, 1, 0, None, 0),
]


def write_sample_sources(
    spark: SparkSession, base_dir: Path, overrides: dict | None = None
) -> Sources:
    """Write the sample sources. `overrides` adds or replaces objects; a None value omits one."""
    objects = {
        key: body
        for key, body in (SOURCE_OBJECTS | (overrides or {})).items()
        if body is not None
    }
    catalog_entry = {"table_schema": "support", "table_name": "web_form_request_1"}
    dump_dir = write_tables(
        base_dir / "dump",
        web_db_tables=[
            catalog_entry,
            {**catalog_entry, "table_name": "web_form_request_empty"},
        ],
        web_db_rows=[
            {**catalog_entry, **dict(zip(WEB_FORMS.source_keys, form))}
            for form in FORMS
        ],
    )
    bucket = FolderBucket(spark, write_objects(base_dir / "bucket", objects))
    return Sources(bucket, ExportedDatabase.in_folder(spark, dump_dir))
