"""Column expressions for order statuses and status change events."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ordermill.schema import ORDER_STATUSES

_STATUS_LIST = ", ".join(f"'{status}'" for status in ORDER_STATUSES)

# The 1-based position of ``status`` in the order lifecycle. It breaks ties between events with the same timestamp.
STAGE_SQL = f"find_in_set(status, '{','.join(ORDER_STATUSES)}')"


def is_valid_status_event() -> Column:
    """Check whether an event has an order id, a timestamp and an exact match for a known status. Never null."""
    return expr(
        f"order_id IS NOT NULL AND changed_at IS NOT NULL AND (status IN ({_STATUS_LIST})) IS TRUE"
    )


def status_from_stage(stage: str) -> Column:
    """Return the status at a 1-based position in the order lifecycle."""
    return expr(f"elt({stage}, {_STATUS_LIST})")
