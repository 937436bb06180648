"""DuckDB SQL equivalents of the response queries."""

from fieldtally.campaign_sql import ELIGIBLE_VOTERS, QUALIFIES, SUPPORT_ANSWERS

RECENT_RESPONSES = (
    "SELECT * FROM voter_responses WHERE responded_at >= DATE '2020-09-11'"
)

QUALIFYING_RESPONSES = f"""
SELECT 'voter' AS origin, person_id, state, responded_at, answer_id FROM voter_responses
WHERE {QUALIFIES}
UNION ALL
SELECT 'crm', person_id, NULL, responded_at, answer_id FROM crm_responses WHERE {QUALIFIES}
"""

RESPONSE_KINDS = f"""
SELECT state,
    CASE
        WHEN {QUALIFIES} THEN 'qualifying'
        WHEN responded_at >= DATE '2020-09-11'
            THEN if(question_id = 369282, 'other_answer', 'other_question')
        ELSE if(responded_at IS NULL, 'undated', 'before_cutoff')
    END AS kind,
    count(*) AS responses
FROM voter_responses GROUP BY ALL
"""

ALL_SUPPORT_ANSWERS = """
SELECT * FROM voter_responses
WHERE COLUMNS(* EXCLUDE responded_at) IS NOT NULL AND question_id = 369282
"""

SUPPORTER_COUNTS = f"""
SELECT state, count(DISTINCT person_id) AS asked,
    count(DISTINCT person_id) FILTER (answer_id IN (1519015, 1519016)) AS supporters
FROM ({ALL_SUPPORT_ANSWERS}) GROUP BY state
"""

AUDIENCE_LATEST_ANSWERS = f"""
SELECT * FROM ({ELIGIBLE_VOTERS})
LEFT JOIN (
    SELECT DISTINCT ON (person_id, state) person_id, state, answer_id, responded_at
    FROM ({ALL_SUPPORT_ANSWERS})
    ORDER BY responded_at DESC NULLS LAST, answer_id
) USING (person_id, state)
"""

SUPPORT_SHIFTS = f"""
SELECT state, first_answer, last_answer, count(*) AS people,
    CASE (last_answer IN (1519015, 1519016))::INT - (first_answer IN (1519015, 1519016))::INT
        WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' ELSE 'same'
    END AS shift
FROM (
    SELECT state,
        first(answer_id ORDER BY responded_at, answer_id) AS first_answer,
        first(answer_id ORDER BY responded_at DESC, answer_id) AS last_answer
    FROM ({SUPPORT_ANSWERS})
    GROUP BY person_id, state
    HAVING count(DISTINCT responded_at) > 1
)
GROUP BY state, first_answer, last_answer
"""
