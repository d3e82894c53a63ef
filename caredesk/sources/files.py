"""Read a feed's objects in its source format, regardless of file extension."""

from pyspark.sql import DataFrame

from caredesk.feeds import AGENTS, SOCIAL, Feed
from caredesk.sources.bucket import Objects
from caredesk.sources.csv_files import EXPORT_DIALECT, WORKSHEET_DIALECT, read_csv
from caredesk.sources.json_files import read_json


def read_files(objects: Objects, feed: Feed) -> DataFrame:
    """Read objects into entries using the feed's file format."""
    if feed is SOCIAL:
        return read_json(objects)
    return read_csv(objects, WORKSHEET_DIALECT if feed is AGENTS else EXPORT_DIALECT)
