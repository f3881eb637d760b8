"""Factory functions that open a store from a service URL or a directory path."""

from tollwatch.schemas import INGEST_TIME_COL
from tollwatch.stores.alerts import RECORD_KEY, AlertTable, WindowAlertStore
from tollwatch.stores.calls import CallStore
from tollwatch.stores.database import DatabaseAlertTable
from tollwatch.stores.search_index import CallIndex, SearchCluster, WindowAlertIndex

_OPENSEARCH_SCHEME = "opensearch://"


def open_call_store(
    address: str, time_col: str = INGEST_TIME_COL
) -> CallStore | CallIndex:
    """Open the daily indexes at ``opensearch://nodes/prefix``, or a file-based store."""
    if address.startswith(_OPENSEARCH_SCHEME):
        return CallIndex(*_parse_opensearch_address(address), time_col)
    return CallStore(address, time_col)


def open_window_alert_store(address: str) -> WindowAlertStore | WindowAlertIndex:
    """Open the index at ``opensearch://nodes/name``, or a file-based store."""
    if address.startswith(_OPENSEARCH_SCHEME):
        return WindowAlertIndex(*_parse_opensearch_address(address))
    return WindowAlertStore(address)


def open_alert_table(
    address: str, key: tuple[str, ...] = RECORD_KEY
) -> AlertTable | DatabaseAlertTable:
    """Open the ``call_alerts`` database table at a ``jdbc:`` URL, or a file-based table."""
    if not address.startswith("jdbc:"):
        return AlertTable(address, key)
    if key != RECORD_KEY:
        raise ValueError("the database table is keyed by record id alone")
    return DatabaseAlertTable(address)


def _parse_opensearch_address(address: str) -> tuple[SearchCluster, str]:
    nodes, _, index = address.removeprefix(_OPENSEARCH_SCHEME).partition("/")
    if not nodes or not index:
        raise ValueError(f"expected {_OPENSEARCH_SCHEME}nodes/index, not {address}")
    return SearchCluster(nodes), index
