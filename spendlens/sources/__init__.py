"""Readers and validation for billing inputs."""

from spendlens.sources.billing import (
    BILLING_LINE_COLUMNS,
    MODEL_COLUMNS,
    REQUIRED_COLUMNS,
    billing_checks,
    ingest_billing,
    missing_columns,
    missing_columns_message,
    read_billing_lines,
    read_table,
    require_valid,
    required_columns_check,
    type_billing,
)
from spendlens.sources.lineitem import LINEITEM_BILLING_VIEW_SQL, lineitem_billing_view

__all__ = [
    "BILLING_LINE_COLUMNS",
    "MODEL_COLUMNS",
    "REQUIRED_COLUMNS",
    "billing_checks",
    "ingest_billing",
    "missing_columns",
    "missing_columns_message",
    "read_billing_lines",
    "read_table",
    "require_valid",
    "required_columns_check",
    "type_billing",
    "lineitem_billing_view",
]
