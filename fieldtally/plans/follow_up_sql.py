"""DuckDB SQL equivalents of the follow-up queries."""

from fieldtally.campaign_sql import ATTEMPTS, ELIGIBLE_VOTERS, LATEST_SUPPORT_ANSWERS
from fieldtally.plans.effort_sql import OPT_OUTS
from fieldtally.plans.texting_sql import PLATFORM_TOUCHES

PLEDGERS = f"SELECT DISTINCT person_id, state FROM ({PLATFORM_TOUCHES}) WHERE result = 'Pledge'"

TURNOUT_CHASE_LIST = f"""
WITH latest AS ({LATEST_SUPPORT_ANSWERS}),
supporters AS (
    SELECT person_id, state, 'answer' AS basis FROM latest WHERE answer_id IN (1519015, 1519016)
    UNION ALL
    SELECT person_id, state, 'pledge' FROM ({PLEDGERS}) ANTI JOIN latest USING (person_id, state)
)
SELECT person_id, state, basis,
    first(channel ORDER BY touched_at DESC NULLS LAST, channel DESC) FILTER (reached) AS reached_by,
    max(touched_at) AS last_attempt_at
FROM supporters
JOIN ({ELIGIBLE_VOTERS}) USING (person_id, state)
ANTI JOIN ({OPT_OUTS}) USING (person_id, state)
LEFT JOIN (
    {ATTEMPTS}
    UNION ALL
    SELECT person_id, state, 'SMS Text', touched_at, result IS NOT NULL FROM ({PLATFORM_TOUCHES})
) USING (person_id, state)
GROUP BY ALL
"""

PLEDGE_CONSISTENCY = f"""
SELECT state, count(*) AS pledged, count(answer_id) AS asked,
    count(*) FILTER (answer_id IN (1519015, 1519016)) AS supporters,
    supporters / nullif(asked, 0) AS support_rate
FROM ({PLEDGERS}) LEFT JOIN ({LATEST_SUPPORT_ANSWERS}) USING (person_id, state)
GROUP BY state
"""
