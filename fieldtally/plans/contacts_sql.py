"""DuckDB reference SQL for the contact log queries."""

from fieldtally.campaign_sql import ATTEMPTS, NAMED_CRM_CONTACTS, VOTER_TOUCHES

VOTER_CONTACT_LOG = "SELECT * FROM voter_contacts"

COMBINED_CONTACT_LOG = f"""
SELECT 'voter' AS origin, contact_id, person_id, state, contacted_at FROM voter_contacts
UNION ALL
SELECT 'crm', contact_id, person_id, state, contacted_at FROM ({NAMED_CRM_CONTACTS})
"""

LOGGED_TEXTS = f"""
SELECT person_id, state, result, touched_at FROM ({VOTER_TOUCHES}) WHERE channel = 'SMS Text'
"""

RANK_TOUCHES = f"""
SELECT channel, person_id, row_number() OVER newest_first AS touch_rank,
    contact_id, state, result, touched_at
FROM ({VOTER_TOUCHES})
WINDOW newest_first AS (
    PARTITION BY channel, person_id
    ORDER BY touched_at DESC, result NULLS LAST, contact_id, state NULLS LAST
)
"""

LATEST_RESULT_BREAKDOWN = f"""
SELECT state, channel, result, count(*) AS people,
    count(*) / sum(count(*)) OVER (PARTITION BY state, channel) AS share
FROM (
    SELECT DISTINCT ON (person_id, state, channel) * FROM ({VOTER_TOUCHES})
    WHERE person_id IS NOT NULL AND state IS NOT NULL
    ORDER BY touched_at DESC, result NULLS LAST
)
GROUP BY state, channel, result
"""

CONTACT_COUNTS = """
count(DISTINCT person_id) FILTER (channel IS NOT NULL) AS attempted,
count(DISTINCT person_id) FILTER (reached) AS canvassed,
count(DISTINCT person_id) FILTER (channel = 'SMS Text') AS texted,
count(DISTINCT person_id) FILTER (channel = 'SMS Text' AND reached) AS t_canvassed,
count(DISTINCT person_id) FILTER (channel = 'Phone') AS called,
count(DISTINCT person_id) FILTER (channel = 'Phone' AND reached) AS c_canvassed
"""

CONTACT_FUNNEL = f"SELECT state, {CONTACT_COUNTS} FROM ({ATTEMPTS}) GROUP BY state"

DAILY_CONTACT_VOLUMES = """
SELECT contacted_at::DATE AS day, count(*) AS contact_rows FROM voter_contacts GROUP BY day
"""
