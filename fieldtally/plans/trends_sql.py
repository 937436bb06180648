"""DuckDB SQL equivalents of the trend queries."""

from fieldtally.campaign_sql import (
    ATTEMPTS,
    DRIVE_DAYS,
    ELIGIBLE_VOTERS,
    NAMED_CRM_CONTACTS,
    NAMED_VOTER_CONTACTS,
    SUPPORTER_ANSWERS,
)

DAILY_CUMULATIVE_PROGRESS = f"""
SELECT state, day, count(*) AS universe,
    count(*) FILTER (attempted_on = day) AS new_attempted,
    count(*) FILTER (reached_on = day) AS new_reached,
    count(*) FILTER (attempted_on <= day) AS attempted,
    count(*) FILTER (reached_on <= day) AS reached
FROM ({DRIVE_DAYS}), (
    SELECT state, min(touched_at::DATE) AS attempted_on,
        min(touched_at::DATE) FILTER (reached) AS reached_on
    FROM ({ELIGIBLE_VOTERS}) LEFT JOIN ({ATTEMPTS}) USING (person_id, state)
    GROUP BY person_id, state
)
GROUP BY state, day
"""

PROGRESS_FORECAST = f"""
SELECT state, universe, max(attempted) AS attempted,
    regr_slope(attempted, day - DATE '2020-11-03') AS daily_pace,
    least(regr_intercept(attempted, day - DATE '2020-11-03'), universe) AS projected
FROM ({DAILY_CUMULATIVE_PROGRESS})
WHERE day BETWEEN DATE '2020-10-07' AND DATE '2020-10-20'
GROUP BY state, universe
"""

ROLLING_WEEK_REACH = f"""
SELECT state, day, count(*) AS attempts, count(DISTINCT person_id) AS attempted,
    count(DISTINCT person_id) FILTER (reached) AS reached
FROM ({DRIVE_DAYS}) JOIN ({ATTEMPTS}) ON touched_at::DATE BETWEEN day - 6 AND day
GROUP BY state, day
"""

WEEKLY_CHANNEL_ACTIVITY = f"""
WITH weeks AS (
    SELECT origin, channel, date_trunc('week', contacted_at)::DATE AS week_start,
        count(DISTINCT contact_id) AS contacts, count(DISTINCT person) AS people,
        count(DISTINCT person) FILTER (result = 'Canvassed') AS reached
    FROM (
        SELECT *, 'voter' AS origin, person_id || ':' || state AS person
        FROM ({NAMED_VOTER_CONTACTS})
        UNION ALL BY NAME
        SELECT *, 'crm' AS origin, person_id::VARCHAR AS person FROM ({NAMED_CRM_CONTACTS})
    )
    WHERE contacted_at >= DATE '2020-09-11'
    GROUP BY ALL
)
SELECT w.*, w.contacts - coalesce(past.contacts, 0) AS contacts_change
FROM weeks w
LEFT JOIN weeks past ON past.origin = w.origin AND past.channel IS NOT DISTINCT FROM w.channel
    AND past.week_start = w.week_start - 7
"""

FIRST_CONTACT_COHORTS = f"""
SELECT state, date_trunc('week', first_at)::DATE AS cohort_week, count(*) AS people,
    count(hours) AS identified, count(*) FILTER (hours <= 24) AS within_day,
    count(*) FILTER (hours <= 168) AS within_week, median(hours) AS median_hours
FROM (
    SELECT *, (
        SELECT min(epoch_us(responded_at) - epoch_us(first_at)) / 3600e6 FROM ({SUPPORTER_ANSWERS})
        WHERE person_id = v.person_id AND state = v.state AND responded_at >= first_at
    ) AS hours
    FROM (SELECT person_id, state, min(touched_at) AS first_at FROM ({ATTEMPTS}) GROUP BY ALL) v
)
GROUP BY ALL
"""
