"""Fragments for the DuckDB statements that state what each analysis returns.

Each analysis module keeps, beside its Spark code, a SQL statement over the five tables
(registered as views under their own names) computing the same result in a plain relational
way. The test suite runs both and compares them. The fragments here keep the exact rounding
rules identical on both sides.
"""

from __future__ import annotations


def pct_sql(num: str, den: str, places: int) -> str:
    """``100*num/den`` rounded half away from zero to ``places`` decimals as DOUBLE; NULL when
    ``den`` is 0 or NULL."""
    factor = 2 * 100 * 10**places
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(((CAST({num} AS BIGINT) * {factor} + ({den})) "
        f"// (2 * ({den}))) AS DOUBLE) / {10**places} END)"
    )


def pct_units_sql(num: str, den: str, places: int) -> str:
    """As :func:`pct_sql`, as an integer count of ``10^-places`` units."""
    factor = 2 * 100 * 10**places
    return (
        f"(CASE WHEN ({den}) > 0 THEN (CAST({num} AS BIGINT) * {factor} + ({den})) "
        f"// (2 * ({den})) END)"
    )


def rounded_quotient_sql(num: str, den: str, places: int) -> str:
    """``num/den`` rounded half away from zero to ``places`` decimals as DOUBLE."""
    factor = 2 * 10**places
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(((CAST({num} AS BIGINT) * {factor} + ({den})) "
        f"// (2 * ({den}))) AS DOUBLE) / {10**places} END)"
    )


# Each event once: repeated deliveries are identical rows.
DISTINCT_EVENTS = "SELECT DISTINCT * FROM visit_events"

# Distinct events with a known type and page, with names and page attributes.
PAGE_EVENTS = f"""
    SELECT e.*, ei.event_name, ph.page_name, ph.product_category, ph.product_id
    FROM ({DISTINCT_EVENTS}) e
    JOIN event_identifier ei ON e.event_type = ei.event_type
    JOIN page_hierarchy ph ON e.page_id = ph.page_id
"""

# Distinct events with a known type, with their names.
NAMED_EVENTS = f"""
    SELECT e.*, ei.event_name
    FROM ({DISTINCT_EVENTS}) e
    JOIN event_identifier ei ON e.event_type = ei.event_type
"""
