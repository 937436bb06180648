"""DuckDB reference SQL for the CRM report history, replicating the logs for each export date."""

from fieldtally.campaign_sql import NAMED_CRM_CONTACTS, QUALIFIES

CRM_HISTORY = f"""
WITH contacts AS (
    SELECT *, if(contacted_at >= DATE '2020-09-11', channel, NULL) AS touch
    FROM (SELECT DISTINCT * FROM target_exports WHERE subgroup = 'Tier 5: GOTV')
    JOIN ({NAMED_CRM_CONTACTS}) USING (person_id)
    WHERE loaded_at::DATE <= export_date
),
supported AS (
    FROM contacts c WHERE contacted_at::DATE <= export_date AND EXISTS (
        FROM crm_responses
        WHERE person_id = c.person_id AND responded_at = c.contacted_at AND {QUALIFIES}
    )
),
credits AS (
    SELECT export_date, person_id, ifnull(calling_state, state) AS state, 'text' AS method
    FROM supported
    LEFT JOIN (
        SELECT DISTINCT export_date, person_id, state AS calling_state FROM contacts
        WHERE touch = 'Phone'
    ) USING (export_date, person_id)
    WHERE touch = 'SMS Text'
    UNION
    SELECT export_date, person_id, state, 'call' FROM supported s
    WHERE touch = 'Phone' AND EXISTS (
        FROM contacts
        WHERE export_date = s.export_date AND person_id = s.person_id
            AND touch = 'SMS Text' AND contacted_at <> s.contacted_at
    )
),
people AS (
    SELECT export_date, unnest([state, 'All States']) AS label,
        bool_or(touch IN ('SMS Text', 'Phone')) AS attempted,
        bool_or(touch IN ('SMS Text', 'Phone') AND result = 'Canvassed') AS canvassed,
        bool_or(touch = 'SMS Text') AS texted,
        bool_or(touch = 'SMS Text' AND result = 'Canvassed') AS t_canvassed,
        bool_or(touch = 'Phone') AS called,
        bool_or(touch = 'Phone' AND result = 'Canvassed') AS c_canvassed,
        bool_or(method IS NOT NULL) AS ids,
        bool_or(method = 'text') AS t_ids,
        bool_or(method = 'call') AS c_ids
    FROM (FROM contacts UNION ALL BY NAME FROM credits)
    WHERE state NOT IN ('DIST', 'OTHER')
    GROUP BY export_date, person_id, state
)
SELECT export_date, label AS state, count(*) AS universe,
    count_if(COLUMNS(* EXCLUDE (export_date, label)) IS TRUE)::BIGINT
FROM people
GROUP BY export_date, label
"""
