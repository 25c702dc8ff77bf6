"""Declared schemas of every table the library reads or writes.

Money is ``decimal(18,2)``, ratios are ``decimal(18,4)`` fractions, ids are ``bigint``.
Readers always pass these schemas so nothing is inferred from the files.
"""

from __future__ import annotations

import functools

from pyspark.sql.types import DecimalType, StructType

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 4)

# The 14 published detail columns, in order.
DETAIL_COLUMNS = [
    "date_key", "store_id", "department_id", "gross_sales", "discount_amount", "net_sales",
    "cogs", "gross_margin", "gross_margin_pct", "transactions", "units_sold", "avg_ticket",
    "discount_rate", "promo_flag",
]

# The landed detail feed: the published columns plus delivery metadata.
FEED_COLUMNS = DETAIL_COLUMNS + ["loaded_at", "source_file"]

# The measure columns of a detail row (everything but the key and delivery metadata).
DETAIL_MEASURES = DETAIL_COLUMNS[3:]

SUMMARY_COLUMNS = [
    "date_key", "store_id", "gross_sales_total", "net_sales_total", "transactions_total",
    "labor_cost", "labor_cost_pct",
]

LOG_COLUMNS = ["date_key", "store_id", "department_id", "anomaly_type", "description"]

# The four fault types, in the order reports list them.
ANOMALY_TYPES = ["integrity_breach", "missing_department", "margin_outlier", "duplicate_row"]

_DDL = {
    "department_sales": (
        "date_key DATE, store_id BIGINT, department_id BIGINT, gross_sales DECIMAL(18,2), "
        "discount_amount DECIMAL(18,2), net_sales DECIMAL(18,2), cogs DECIMAL(18,2), "
        "gross_margin DECIMAL(18,2), gross_margin_pct DECIMAL(18,4), transactions BIGINT, "
        "units_sold BIGINT, avg_ticket DECIMAL(18,2), discount_rate DECIMAL(18,4), "
        "promo_flag BOOLEAN, loaded_at TIMESTAMP_NTZ, source_file STRING"
    ),
    "store_summary": (
        "date_key DATE, store_id BIGINT, gross_sales_total DECIMAL(18,2), "
        "net_sales_total DECIMAL(18,2), transactions_total BIGINT, labor_cost DECIMAL(18,2), "
        "labor_cost_pct DECIMAL(18,4), loaded_at TIMESTAMP_NTZ"
    ),
    "anomaly_log": (
        "date_key DATE, store_id BIGINT, department_id BIGINT, anomaly_type STRING, "
        "description STRING"
    ),
    "stores": (
        "store_id BIGINT, store_name STRING, address STRING, city STRING, zip STRING, "
        "county_fips STRING, trade_area_profile STRING, sqft INT, open_date DATE, "
        "base_daily_revenue DECIMAL(18,2)"
    ),
    "departments": (
        "department_id BIGINT, department_name STRING, is_perishable BOOLEAN, "
        "seasonal_profile STRING, base_margin_pct DECIMAL(18,4), "
        "items_per_transaction DECIMAL(18,4)"
    ),
    "promotions": (
        "promo_id BIGINT, department_id BIGINT, promo_name STRING, promo_type STRING, "
        "discount_pct DECIMAL(18,4), start_date DATE, end_date DATE, lift_factor DECIMAL(18,4)"
    ),
    "plan_factors": "factor_kind STRING, profile STRING, factor_key STRING, factor DOUBLE",
    "economic_observations": (
        "series_id STRING, series_name STRING, obs_date TIMESTAMP_NTZ, value DOUBLE, source STRING"
    ),
    "series_catalog": "series_id STRING, series_name STRING, provider STRING, required BOOLEAN",
    "index_payloads": (
        "payload_id BIGINT, provider STRING, requested_series STRING, "
        "fetched_at TIMESTAMP_NTZ, body STRING"
    ),
    "report_notes": "note_id BIGINT, note_kind STRING, weekday INT, note_text STRING",
    "run_ledger": (
        "ledger_id BIGINT, date_key DATE, table_name STRING, row_count BIGINT, "
        "committed_at TIMESTAMP_NTZ, run_id STRING"
    ),
    # Observation rows after dates are narrowed (snapshots, flattened payloads).
    "observations": "series_id STRING, series_name STRING, date DATE, value DOUBLE, source STRING",
}


@functools.cache
def schema(name: str) -> StructType:
    """The declared schema of a table (parsed on first use, which needs an active session)."""
    return StructType.fromDDL(_DDL[name])


def ddl(name: str) -> str:
    """The declared schema of a table as a DDL string."""
    return _DDL[name]


def published(name: str) -> StructType:
    """The columns written to the daily partitions (delivery metadata removed)."""
    cols = {"department_sales": DETAIL_COLUMNS, "store_summary": SUMMARY_COLUMNS,
            "anomaly_log": LOG_COLUMNS}[name]
    full = schema(name)
    return StructType([full[c] for c in cols])
