"""DuckDB SQL query for the records to write back to the voter file."""

from fieldtally.campaign_sql import NAMED_VOTER_CONTACTS
from fieldtally.plans.texting_sql import PLATFORM_TOUCHES

MISSING_RECORDS = f"""
WITH answers AS (
    SELECT person_id, state, touched_at::DATE AS day, result FROM ({PLATFORM_TOUCHES})
    WHERE result IN ('Canvassed', 'Pledge') AND touched_at IS NOT NULL
)
SELECT person_id, state, day, 'contact' AS kind FROM answers a
WHERE NOT EXISTS (
    FROM ({NAMED_VOTER_CONTACTS})
    WHERE person_id = a.person_id AND state = a.state AND contacted_at::DATE = a.day
        AND channel = 'SMS Text' AND result = 'Canvassed'
)
UNION
SELECT person_id, state, day, 'pledge' FROM answers a
WHERE result = 'Pledge' AND NOT EXISTS (
    FROM voter_responses
    WHERE person_id = a.person_id AND state = a.state AND responded_at::DATE = a.day
        AND question_id = 369282 AND answer_id IN (1519015, 1519016)
)
"""
