"""DuckDB reference queries for each streaming job's result after all input has been processed."""

from fieldtally.campaign_sql import (
    ATTEMPTS,
    ELIGIBLE_MEMBERS,
    NAMED_CRM_CONTACTS,
    NAMED_VOTER_CONTACTS,
)
from fieldtally.plans.contacts_sql import CONTACT_COUNTS
from fieldtally.plans.texting_sql import PLATFORM_TOUCHES

LOGGED_FUNNEL = f"""
SELECT state, segment, count(DISTINCT person_id) AS universe, {CONTACT_COUNTS}
FROM ({ELIGIBLE_MEMBERS}) LEFT JOIN ({ATTEMPTS}) USING (person_id, state)
GROUP BY state, segment
"""

LANDED_CONTACTS = f"""
SELECT DISTINCT * FROM ({NAMED_CRM_CONTACTS})
WHERE person_id IS NOT NULL AND contacted_at IS NOT NULL
"""

HOURLY_ACTIVITY = f"""
SELECT state, channel, date_trunc('hour', contacted_at) AS hour_start,
    count(DISTINCT contact_id) FILTER (timely) AS contacts,
    count(DISTINCT contact_id) FILTER (timely AND result = 'Canvassed') AS reached,
    count(DISTINCT contact_id) - contacts AS late_contacts
FROM (
    SELECT *, loaded_at <= contacted_at + INTERVAL 24 HOUR AS timely FROM ({NAMED_VOTER_CONTACTS})
    WHERE contacted_at BETWEEN DATE '2020-09-11' AND loaded_at AND channel IN ('SMS Text', 'Phone')
)
GROUP BY state, channel, hour_start
"""

PLEDGED_VOTERS = f"""
SELECT person_id, state, min(touched_at)::DATE AS first_pledged_on,
    max(touched_at)::DATE AS last_pledged_on
FROM ({PLATFORM_TOUCHES}) WHERE result = 'Pledge'
GROUP BY person_id, state
"""

CONTACT_BURSTS = f"""
WITH paused AS (
    SELECT *, touched_at - lag(touched_at) OVER (PARTITION BY person_id, state ORDER BY touched_at)
        > INTERVAL 60 MINUTE AS after_pause
    FROM ({ATTEMPTS})
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY person_id, state ORDER BY touched_at)
        AS burst
    FROM paused
)
SELECT person_id, state, min(touched_at) AS started_at, max(touched_at) AS ended_at,
    count(*) AS attempts, bool_or(reached) AS reached
FROM numbered
GROUP BY person_id, state, burst
HAVING count(*) > 1
"""
