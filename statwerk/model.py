"""The canonical fact model: key columns, breakdowns and region levels.

A fact is one value for a region, a year, an indicator and a breakdown. The
four classic breakdown columns (gender, nationality, age group, migration
background) are joined by ``category``, which holds every other breakdown as
key-sorted ``key:code`` pairs joined with ``|``, or ``total``. Totals and their
parts share the table, so ``is_total`` marks rows with no breakdown at all.
"""

from __future__ import annotations

TOTAL = "total"

BREAKDOWNS = ["gender", "nationality", "age_group", "migration_background", "category"]

# The fact key; a series is the fact key without the year.
FACT_KEY = ["region_code", "year", "indicator_id"] + BREAKDOWNS
SERIES_KEY = ["region_code", "indicator_id"] + BREAKDOWNS

# Columns of the canonical (current) fact table.
FACT_COLUMNS = FACT_KEY + [
    "value", "is_total", "notes", "data_quality_flag", "extracted_at", "loaded_at",
]

VALUE_TYPE = "decimal(20,4)"

# Region level by code length. DG is the nation code.
NATION_CODE = "DG"
STATE_CODE = "05"

# Tables of the raw deliveries and the legacy warehouse.
TABLES = (
    "geography", "indicators", "time_periods", "facts_legacy", "export_lines",
    "commuter_lines", "wage_sheets", "api_responses", "load_log", "user_questions",
)
