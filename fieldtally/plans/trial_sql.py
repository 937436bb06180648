"""DuckDB SQL equivalent of the trial readout query."""

TRIAL_EFFECT_READOUT = """
WITH participants AS (
    SELECT person_id, state, min(arm) AS arm,
        count(*) FILTER (answer_id IN (1519015, 1519016)) > 0 AS supports
    FROM channel_trial
    WHERE person_id IS NOT NULL AND state IS NOT NULL AND arm IN ('none', 'text', 'call')
    GROUP BY person_id, state HAVING count(DISTINCT channel_trial.arm) = 1
),
arms AS (
    SELECT grain, state, segment, arm, count(*) AS people, count(*) FILTER (supports) AS supporters
    FROM (
        SELECT 'all' AS grain, arm, supports FROM participants
        UNION ALL BY NAME
        SELECT 'state' AS grain, state, arm, supports FROM participants
        UNION ALL BY NAME
        SELECT 'segment' AS grain, segment, arm, supports
        FROM participants
        JOIN (SELECT DISTINCT person_id, state, segment FROM audience) USING (person_id, state)
        WHERE segment IS NOT NULL
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (p, q), p - q AS effect,
    sqrt(p * (1 - p) / people + q * (1 - q) / control_people) AS std_error
FROM (
    SELECT t.*, coalesce(c.people, 0) AS control_people,
        coalesce(c.supporters, 0) AS control_supporters,
        t.supporters / t.people AS p, c.supporters / c.people AS q
    FROM arms t
    LEFT JOIN arms c ON c.arm = 'none' AND c.grain = t.grain
        AND c.state IS NOT DISTINCT FROM t.state AND c.segment IS NOT DISTINCT FROM t.segment
    WHERE t.arm <> 'none'
)
"""
