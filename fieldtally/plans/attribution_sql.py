"""DuckDB reference SQL for the attribution queries."""

from fieldtally.campaign_sql import ATTEMPTS, SUPPORTER_ANSWERS
from fieldtally.plans.voter_report_sql import ATTRIBUTE_VOTER_IDS, EVIDENCE_CTES

ANSWERED_ATTEMPTS = f"""
SELECT person_id, state, channel, touched_at AS matched_at
FROM ({ATTEMPTS}) JOIN ({SUPPORTER_ANSWERS}) USING (person_id, state)
WHERE touched_at = responded_at
"""

UNCREDITED_SUPPORTERS = f"""
WITH {EVIDENCE_CTES},
touches AS (
    SELECT person_id, state, touched_at, false AS is_call FROM texts
    UNION ALL
    SELECT person_id, state, touched_at, true FROM calls
)
SELECT person_id, state, min(s.touched_at) AS first_answer_at,
    CASE
        WHEN bool_or(is_call AND t.touched_at = s.touched_at) THEN 'call_without_text'
        WHEN bool_or(t.touched_at::DATE = s.touched_at::DATE) THEN 'same_day'
        WHEN count(is_call) > 0 THEN 'other_day'
        ELSE 'no_touch'
    END AS reason
FROM (FROM support ANTI JOIN ({ATTRIBUTE_VOTER_IDS}) USING (person_id, state)) s
LEFT JOIN touches t USING (person_id, state)
GROUP BY person_id, state
"""

LAST_TOUCH_ATTRIBUTION = f"""
SELECT DISTINCT ON (s.person_id, s.state, responded_at) s.*, channel, touched_at
FROM ({SUPPORTER_ANSWERS}) s
LEFT JOIN ({ATTEMPTS}) a ON a.person_id = s.person_id AND a.state = s.state
    AND touched_at BETWEEN responded_at - INTERVAL 168 HOUR AND responded_at
ORDER BY touched_at DESC, channel <> 'SMS Text'
"""

SHARED_TOUCH_ATTRIBUTION = f"""
SELECT state, channel, count(*) AS attempts, count(DISTINCT person_id) AS supporters,
    sum(share) AS credit
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY person_id, state) AS share
    FROM ({ATTEMPTS}) a
    WHERE touched_at <= (
        SELECT min(responded_at) FROM ({SUPPORTER_ANSWERS})
        WHERE person_id = a.person_id AND state = a.state
    )
)
GROUP BY state, channel
"""
