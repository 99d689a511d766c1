"""Ad hoc SQL queries over the source tables and their derived extracts."""

import re
from collections.abc import Iterator
from itertools import chain, count

from pyspark.sql import DataFrame

from forecourt.plans.extracts import EXTRACTS
from forecourt.sources import schemas
from forecourt.sources.warehouse import Warehouse

# Starter query: the row count and latest date per source table and month.
SOURCE_ACTIVITY_SQL = """
WITH dated (source_table, day) AS (
    SELECT 'listings', date(created_at) FROM listings
    UNION ALL SELECT 'guide_prices', created_on FROM guide_prices
    UNION ALL SELECT 'inventory_days', inventory_date FROM inventory_days
    UNION ALL SELECT 'page_views', date(event_time) FROM page_views
    UNION ALL SELECT 'vehicles', supply_date FROM vehicles
    UNION ALL SELECT 'reservations', date(created_at) FROM reservations
    UNION ALL SELECT 'opportunities', date(created_at) FROM opportunities
    UNION ALL SELECT 'ledger_entries', transaction_date FROM ledger_entries
    UNION ALL SELECT 'leads', origin_date FROM leads
    UNION ALL SELECT 'agencies', NULL FROM agencies
    UNION ALL SELECT 'commissions', NULL FROM commissions
    UNION ALL SELECT 'finance_log', date(created_at) FROM finance_log
)
SELECT source_table, make_date(year(day), month(day), 1) AS month_start,
       count(*) AS row_count, max(day) AS last_day
FROM dated
GROUP BY ALL
"""

# Match trailing semicolons, even before comments. Quoted text and comments are captured and kept.
_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_TRAILING_SEMICOLON_RE = re.compile(
    rf""";(?=(?:[\s;]|{_COMMENT_PATTERN})*+\Z)|((['"`])(?:\\.|.)*?\2|{_COMMENT_PATTERN})""",
    re.DOTALL,
)


def run_query(warehouse: Warehouse, sql: str) -> DataFrame:
    """Run a single SQL query that can reference the source tables and ``EXTRACTS`` by name.

    Referenced names are bound for this query only, so existing session views are unaffected. The
    SQL runs as a subquery, which also rules out statements that modify data.
    Duplicate column names, such as those from a join, get the suffixes ``_2``, ``_3`` and so on.
    """
    tokens = set(re.findall(r"\w+", sql.lower()))
    tables = {name: warehouse[name] for name in schemas.TABLES if name in tokens}
    tables |= {
        name: build(warehouse) for name, build in EXTRACTS.items() if name in tokens
    }
    bindings = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    with_clause = f"WITH {bindings}" if tables else ""
    query = _TRAILING_SEMICOLON_RE.sub(r"\1", sql)
    if tables:
        query = query.replace("{", "{{").replace("}", "}}")
    result_df = warehouse.spark.sql(
        f"{with_clause} SELECT * FROM (\n{query}\n)", **tables
    )
    return result_df.toDF(*_make_names_unique(result_df.columns))


def _make_names_unique(names: list[str]) -> Iterator[str]:
    reserved_names = {name.lower() for name in names}
    used_names = set()
    for name in names:
        suffixed_names = (
            f"{name}_{n}"
            for n in count(2)
            if f"{name}_{n}".lower() not in reserved_names
        )
        unique_name = next(
            candidate
            for candidate in chain([name], suffixed_names)
            if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        yield unique_name
