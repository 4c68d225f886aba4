"""Load markers that ensure a read of the three tables comes from a single completed load.

The tables are written sequentially, not atomically. A writer therefore adds one marker before it
starts and another when it finishes, and a reader checks the latest marker before and after reading.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from newsdesk.jobs.checks import WarehouseError
from newsdesk.sources.warehouse import ReadableWarehouse, Warehouse

FULL_REFRESH = "full refresh"


@contextmanager
def changing(warehouse: Warehouse, change: str) -> Iterator[None]:
    """Mark a change as started, then as completed if the ``with`` block exits normally.

    A failed change stays pending until it is rerun or a full refresh replaces all the data.
    """
    version, pending = _read_latest_marker(warehouse)
    warehouse.add_mark(version + 1, json.dumps(sorted(pending | {change})))
    yield
    remaining = [] if change == FULL_REFRESH else sorted(pending - {change})
    warehouse.add_mark(version + 2, json.dumps(remaining))


@contextmanager
def one_load(warehouse: ReadableWarehouse) -> Iterator[None]:
    """Raise ``WarehouseError`` unless all reads in the ``with`` block see one completed load."""
    version, pending = _read_latest_marker(warehouse)
    if pending:
        raise WarehouseError(f"a load has not finished: {', '.join(sorted(pending))}")
    try:
        yield
    finally:
        if _read_latest_marker(warehouse)[0] != version:
            raise WarehouseError(
                "the warehouse was loaded again while it was being read"
            )


def _read_latest_marker(warehouse: ReadableWarehouse) -> tuple[int, set[str]]:
    version, payload = warehouse.latest_mark() or (0, "[]")
    return version, set(json.loads(payload))
