"""SQL building blocks (DuckDB dialect) for the DuckDB statements that restate the jobs."""

from __future__ import annotations

CHART_DAY_KEY = "chart_date IS NOT NULL AND region IS NOT NULL AND chart IS NOT NULL"


def day_sql(col: str = "chart_date") -> str:
    """SQL for the chart day: YYYY-MM-DD, else DD/MM/YYYY, else NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END")


# One row per entry_id (stored copies are identical in every column).
ONE_PER_ENTRY = "SELECT DISTINCT * FROM chart_entries"

# The clean chart history: one copy per entry, latest load per chart-day.
CLEAN_HISTORY = f"""
SELECT o.* FROM ({ONE_PER_ENTRY}) o
JOIN (
  SELECT chart_date, region, chart, file_id FROM (
    SELECT chart_date, region, chart, file_id, min(loaded_at) AS first_loaded
    FROM ({ONE_PER_ENTRY}) WHERE {CHART_DAY_KEY}
    GROUP BY chart_date, region, chart, file_id)
  QUALIFY row_number() OVER (PARTITION BY chart_date, region, chart
                             ORDER BY first_loaded DESC, file_id DESC) = 1
) k ON o.chart_date = k.chart_date AND o.region = k.region AND o.chart = k.chart
   AND o.file_id = k.file_id
UNION ALL
SELECT * FROM ({ONE_PER_ENTRY}) WHERE NOT ({CHART_DAY_KEY})
"""


def with_clean(body: str) -> str:
    """Prefix a statement with the ``clean`` (history) and ``dated`` CTEs."""
    return (f"WITH clean AS ({CLEAN_HISTORY}),\n"
            f"dated AS (SELECT *, {day_sql()} AS day FROM clean)\n{body}")
