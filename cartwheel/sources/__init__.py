"""Reading the shop's tables and storing the tables that jobs produce."""

from cartwheel.sources.storage import (
    append_new_keys,
    create_if_absent,
    read_current,
    replace_table,
)
from cartwheel.sources.tables import (
    audit_once,
    changes_once,
    orders_once,
    read_table,
)

__all__ = [
    "append_new_keys",
    "audit_once",
    "changes_once",
    "create_if_absent",
    "orders_once",
    "read_current",
    "read_table",
    "replace_table",
]
