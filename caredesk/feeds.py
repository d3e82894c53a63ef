"""Source locations and column mappings for the five support desk feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

AUDIT_COLUMNS = ("ingestion_timestamp", "load_timestamp")


@dataclass(frozen=True, eq=False)
class Feed:
    """Configuration for one feed from a source system.

    Attributes:
        name: The feed's folder in the landing and staging areas.
        raw_table: The table that the feed is loaded into.
        source_keys: Mapping of column names to source field names. The first column is the id.
        lineage: The column that holds a record's source file or table.
        prefix: The feed's folder in the source bucket.
        channel: The complaint channel, for complaint feeds.
        time_columns: The columns that hold a complaint's request and resolution times.
    """

    name: str
    raw_table: str
    source_keys: Mapping[str, str]
    lineage: str | None = None
    prefix: str | None = None
    channel: str | None = None
    time_columns: tuple[str, str] | None = None

    @property
    def id_column(self) -> str:
        return next(iter(self.source_keys))

    @property
    def stamps(self) -> tuple[str, ...]:
        """The metadata columns that ingestion adds to every record."""
        return (self.lineage, *AUDIT_COLUMNS) if self.lineage else AUDIT_COLUMNS

    @property
    def document_keys(self) -> dict[str, str]:
        """Mapping of source and metadata columns to their keys in a staged or raw document."""
        return {**self.source_keys, **{column: column for column in self.stamps}}


# Keys must match the source field names exactly, including inconsistent casing and spaces.
CUSTOMERS = Feed(
    name="customers",
    raw_table="customers_raw",
    source_keys={
        "customer_id": "customer_id",
        "name": "name",
        "email": "email",
        "gender": "Gender",
        "date_of_birth": "DATE of biRTH",
        "signup_date": "signup_date",
        "address": "address",
    },
    lineage="source_file",
    prefix="customers/",
)

AGENTS = Feed(
    name="agents",
    raw_table="agents_raw",
    source_keys={
        "id": "iD",
        "name": "NamE",
        "experience": "experience",
        "state": "state",
    },
    prefix="agents/",
)

CALLS = Feed(
    name="call_center_logs",
    raw_table="call_logs_raw",
    source_keys={
        "call_id": "call ID",
        "record_id": "Unnamed: 0",
        "customer_id": "customeR iD",
        "complaint_category": "COMPLAINT_catego ry",
        "agent_id": "agent ID",
        "call_start_time": "call_start_time",
        "call_end_time": "call_end_time",
        "resolution_status": "resolutionstatus",
        "generation_date": "callLogsGenerationDate",
    },
    lineage="source_file",
    prefix="call logs/",
    channel="call_center",
    time_columns=("call_start_time", "call_end_time"),
)

SOCIAL = Feed(
    name="social_media",
    raw_table="social_media_raw",
    source_keys={
        "complaint_id": "complaint_id",
        "customer_id": "customeR iD",
        "complaint_category": "COMPLAINT_catego ry",
        "agent_id": "agent ID",
        "request_date": "request_date",
        "resolution_date": "resolution_date",
        "resolution_status": "resolutionstatus",
        "media_channel": "media_channel",
        "generation_date": "MediaComplaintGenerationDate",
        "post_text": "post_text",
    },
    lineage="source_file",
    prefix="social_medias/",
    channel="social_media",
    time_columns=("request_date", "resolution_date"),
)

WEB_FORMS = Feed(
    name="website_complaints",
    raw_table="web_forms_raw",
    source_keys={
        "request_id": "request_id",
        "customer_id": "customeR iD",
        "complaint_category": "COMPLAINT_catego ry",
        "agent_id": "agent ID",
        "request_date": "request_date",
        "resolution_date": "resolution_date",
        "resolution_status": "resolutionstatus",
        "generation_date": "webFormGenerationDate",
    },
    lineage="source_table",
    channel="website",
    time_columns=("request_date", "resolution_date"),
)

ALL_FEEDS = (CUSTOMERS, AGENTS, CALLS, SOCIAL, WEB_FORMS)
FILE_FEEDS = (CUSTOMERS, CALLS, SOCIAL)
COMPLAINT_FEEDS = (CALLS, SOCIAL, WEB_FORMS)
TEXT_COMPLAINT_FEEDS = (SOCIAL, WEB_FORMS)
CHANNELS = tuple(feed.channel for feed in COMPLAINT_FEEDS)
