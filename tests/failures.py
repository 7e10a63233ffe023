"""Fault injection for failing a job at a specific write."""

from contextlib import contextmanager
from unittest import mock

import pytest

from answerpace.sources.keyed_table import KeyedTable


@contextmanager
def stopped_at(table_name, written=False):
    """Inject and expect a failure before the table's next upsert, or after it if ``written``."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, version, changes):
        is_target = table.path.endswith(f"/{table_name}")
        if written or not is_target:
            original_upsert(table, version, changes)
        if is_target:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(KeyedTable, "upsert", failing_upsert):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
