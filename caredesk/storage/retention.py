"""Find warehouse folders that are eligible for deletion.

The library never deletes data written by an earlier run. Deletion is left to the storage owner,
through a lifecycle rule or a cleanup job with its own permissions.
"""

from collections.abc import Iterator
from datetime import datetime

from caredesk.storage.files import Location
from caredesk.storage.table import Table
from caredesk.storage.warehouse import Warehouse

# Tables are stored at `<layer>/<name>`, and landings at `<layer>/<feed>/<date>`.
_TABLE_DEPTH = 3


def find_expired_folders(warehouse: Warehouse, cutoff: datetime) -> Iterator[str]:
    """Yield folders that were superseded or left unpublished before the timezone-aware `cutoff`.

    Never includes live data or commit markers, which are needed to keep reruns idempotent.
    """
    for table in _tables(warehouse, warehouse.root, _TABLE_DEPTH):
        for folder, unused_since in table.unused_folders().items():
            if unused_since < cutoff:
                yield folder


def _tables(warehouse: Warehouse, folder: str, depth: int) -> Iterator[Table]:
    names = Location(warehouse.spark, folder).child_names()
    if "_commits" in names:
        yield Table(warehouse.spark, folder)
    elif depth:
        for name in names:
            yield from _tables(warehouse, f"{folder}/{name}", depth - 1)
