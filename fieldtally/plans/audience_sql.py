"""DuckDB reference SQL for the audience queries."""

from fieldtally.campaign_sql import ELIGIBLE_MEMBERS, ELIGIBLE_ROWS, ELIGIBLE_VOTERS

EXCLUDED_AUDIENCE = f"""
SELECT *, state IS NULL OR segment IS NULL OR district IS NULL AS undecided
FROM (SELECT * FROM audience EXCEPT ALL {ELIGIBLE_ROWS})
"""

AUDIENCE_SIZES = f"""
SELECT state, segment, count(DISTINCT person_id) AS voters FROM ({ELIGIBLE_ROWS}) GROUP BY ALL
"""

REUSED_ID_COUNTS = f"""
SELECT segment, count(DISTINCT (person_id, state)) FILTER (person_id IS NOT NULL) AS voters,
    count(DISTINCT person_id) AS person_ids
FROM ({ELIGIBLE_ROWS}) GROUP BY segment
"""

AUDIENCE_SIZES_WITH_TOTALS = f"""
{AUDIENCE_SIZES} UNION ALL SELECT 'All States', segment, voters FROM ({REUSED_ID_COUNTS})
"""

SHEET_SORT_ORDER = "state = 'All States', state, segment NULLS LAST"

AUDIENCE_SHEET = f"""
SELECT *, row_number() OVER (ORDER BY {SHEET_SORT_ORDER}) AS position
FROM ({AUDIENCE_SIZES_WITH_TOTALS})
"""

AUDIENCE_LOOKUP = f"SELECT *, state || segment AS lookup FROM ({AUDIENCE_SIZES})"

SEGMENT_SHARES = f"""
SELECT *, voters / state_voters AS share
FROM ({AUDIENCE_SIZES})
JOIN (SELECT state, count(*) AS state_voters FROM ({ELIGIBLE_VOTERS}) GROUP BY state) USING (state)
WHERE voters > 0
"""

STATE_LABELS = f"""
SELECT left(state, 100) AS label, count(DISTINCT state) AS spellings, count(*) AS audience_rows
FROM ({ELIGIBLE_ROWS}) GROUP BY label
"""

AUDIENCE_ROSTER = f"""
SELECT *, row_number() OVER (ORDER BY state, segment NULLS LAST, person_id) AS position
FROM ({ELIGIBLE_MEMBERS})
"""
