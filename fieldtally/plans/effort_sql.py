"""DuckDB reference SQL for the outreach effort queries."""

from fieldtally.campaign_sql import (
    ATTEMPTS,
    ELIGIBLE_MEMBERS,
    ELIGIBLE_VOTERS,
    NAMED_VOTER_CONTACTS,
)

OPT_OUTS = f"""
SELECT person_id, state, min(contacted_at) AS opted_out_at
FROM ({NAMED_VOTER_CONTACTS}) WHERE result = 'Opted Out' GROUP BY ALL
"""

CALL_QUEUE = f"""
SELECT state, person_id, count(touched_at) AS attempts, max(touched_at) AS last_attempt_at,
    row_number() OVER (PARTITION BY state ORDER BY attempts, last_attempt_at, person_id) AS position
FROM ({ELIGIBLE_VOTERS})
ANTI JOIN ({OPT_OUTS}) USING (person_id, state)
LEFT JOIN ({ATTEMPTS}) USING (person_id, state)
GROUP BY state, person_id
HAVING count(*) FILTER (reached) = 0
"""

CONTACT_FREQUENCY = f"""
SELECT segment, texts, calls, count(*) AS people, count(*) FILTER (reached) AS reached
FROM (
    SELECT segment, count(*) FILTER (channel = 'SMS Text') AS texts,
        count(*) FILTER (channel = 'Phone') AS calls, bool_or(reached) AS reached
    FROM ({ELIGIBLE_MEMBERS}) LEFT JOIN ({ATTEMPTS}) USING (person_id, state)
    GROUP BY person_id, state, segment
)
GROUP BY ALL
"""

CHANNEL_OVERLAP = f"""
SELECT segment, channels, count(*) AS people, count(*) FILTER (reached) AS reached
FROM (
    SELECT segment, ifnull(string_agg(DISTINCT channel, '|' ORDER BY channel), '') AS channels,
        bool_or(result = 'Canvassed') AS reached
    FROM ({ELIGIBLE_MEMBERS})
    LEFT JOIN (
        FROM ({NAMED_VOTER_CONTACTS}) WHERE contacted_at >= DATE '2020-09-11' AND channel NOTNULL
    ) USING (person_id, state)
    GROUP BY person_id, state, segment
)
GROUP BY ALL
"""

ATTEMPTS_UNTIL_REACHED = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (run ORDER BY touched_at) AS attempt_no,
        min(touched_at) FILTER (reached) OVER run AS reached_at
    FROM ({ATTEMPTS})
    WINDOW run AS (PARTITION BY person_id, state, channel)
),
counted AS (
    SELECT channel, attempt_no, count(*) AS people, count(*) FILTER (reached) AS reached
    FROM numbered WHERE reached_at IS NULL OR touched_at <= reached_at GROUP BY ALL
)
SELECT *, reached / people AS reach_rate,
    sum(reached) OVER so_far / first(people) OVER so_far AS cumulative_rate
FROM counted
WINDOW so_far AS (PARTITION BY channel ORDER BY attempt_no)
"""

OVER_CONTACTED_PEOPLE = f"""
SELECT person_id, state, max(recent) AS peak_attempts,
    first(touched_at ORDER BY recent DESC, touched_at) AS peak_at, count(*) AS total_attempts
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY person_id, state ORDER BY touched_at
        RANGE INTERVAL '23:59:59.999999' PRECEDING
    ) AS recent
    FROM ({ATTEMPTS})
)
GROUP BY person_id, state
HAVING peak_attempts >= 4
"""

CONTACTS_AFTER_OPT_OUT = f"""
SELECT person_id, state, opted_out_at, count(*) FILTER (channel = 'SMS Text') AS texts_after,
    count(*) FILTER (channel = 'Phone') AS calls_after, max(touched_at) AS last_attempt_at
FROM ({OPT_OUTS}) JOIN ({ATTEMPTS}) USING (person_id, state)
WHERE touched_at > opted_out_at
GROUP BY ALL
"""

CALL_REACH_BY_HOUR = f"""
SELECT state, isodow(touched_at)::INTEGER AS weekday, hour(touched_at)::INTEGER AS hour,
    count(*) AS calls, count(*) FILTER (a.reached) AS reached, avg(a.reached::INT) AS reach_rate,
    reach_rate / nullif(any_value(state_rate), 0) AS lift
FROM (
    SELECT *, avg(reached::INT) OVER (PARTITION BY state) AS state_rate FROM ({ATTEMPTS})
    WHERE channel = 'Phone' AND touched_at::TIME <> TIME '00:00:00'
) a
GROUP BY state, weekday, hour
"""

TEXT_BEFORE_CALL_LIFT = f"""
WITH attempts AS ({ATTEMPTS})
SELECT state,
    count(*) FILTER (warm) AS warm_calls, count(*) FILTER (warm AND reached) AS warm_reached,
    count(*) FILTER (NOT warm) AS cold_calls,
    count(*) FILTER (NOT warm AND reached) AS cold_reached,
    (warm_reached / nullif(warm_calls, 0)) / (nullif(cold_reached, 0) / cold_calls) AS lift
FROM (
    SELECT *, EXISTS (
        FROM attempts
        WHERE person_id = c.person_id AND state = c.state AND channel = 'SMS Text'
            AND touched_at < c.touched_at AND touched_at >= c.touched_at - INTERVAL 72 HOUR
    ) AS warm
    FROM attempts c WHERE channel = 'Phone'
)
GROUP BY state
"""
