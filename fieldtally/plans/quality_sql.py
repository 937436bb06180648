"""DuckDB SQL equivalents of the data quality checks."""

from fieldtally.campaign_sql import ATTEMPTS, ELIGIBLE_VOTERS, UPDATE_TIME
from fieldtally.plans.texting_sql import CONTACT_IDS


def _build_health_check_sql(table: str, join_key: str, ref_table: str) -> str:
    key_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in join_key.split(", ")
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
        count(*) FILTER (NOT ({key_not_null})) AS missing_link,
        (SELECT count(*) FROM {table} ANTI JOIN {ref_table} USING ({join_key}) WHERE {key_not_null})
            AS unmatched
    FROM {table}
    """


INPUT_HEALTH_CHECK = " UNION ALL ".join(
    [
        _build_health_check_sql("voter_contacts", "person_id, state", "audience"),
        _build_health_check_sql("voter_responses", "person_id, state", "audience"),
        _build_health_check_sql("audience", "person_id, state", "voter_contacts"),
        _build_health_check_sql("crm_contacts", "person_id", "target_exports"),
        _build_health_check_sql("crm_responses", "person_id", "crm_contacts"),
        _build_health_check_sql("target_exports", "person_id", "crm_contacts"),
        _build_health_check_sql("messages", "message_id", "message_attributes"),
        _build_health_check_sql("message_attributes", "message_id", "messages"),
        _build_health_check_sql("message_surveys", "contact_id", f"({CONTACT_IDS})"),
    ]
)

CONTACT_LOGS_UNION = """
SELECT 'voter' AS origin, * FROM voter_contacts
UNION ALL BY NAME
SELECT 'crm' AS origin, * FROM crm_contacts
"""

LATE_CONTACT_PROFILE = f"""
SELECT origin,
    CASE
        WHEN delay > 7 THEN 'later' WHEN delay > 1 THEN 'within_week' WHEN delay = 1 THEN 'next_day'
        WHEN delay = 0 THEN 'same_day' WHEN delay < 0 THEN 'future' ELSE 'undated'
    END AS lateness,
    count(*) AS contacts, count(*) FILTER (loads > 1) AS resent,
    count(*) FILTER (versions > 1) AS corrected
FROM (
    SELECT origin, min(loaded_at)::DATE - min(contacted_at)::DATE AS delay,
        count(DISTINCT loaded_at) AS loads,
        count(DISTINCT (person_id, state, committee_id, contacted_at, contact_type_id, result_id))
            AS versions
    FROM ({CONTACT_LOGS_UNION}) GROUP BY origin, contact_id
)
GROUP BY ALL
"""

FEED_FRESHNESS = f"""
SELECT origin, max(loaded_at) FILTER (loaded_at <= {UPDATE_TIME}) AS last_loaded_at,
    {UPDATE_TIME} AS update_time, epoch(update_time - last_loaded_at) / 3600 AS hours_behind
FROM (VALUES ('voter'), ('crm')) AS logs(origin) LEFT JOIN ({CONTACT_LOGS_UNION}) USING (origin)
GROUP BY origin
"""

STATE_SPELLING_LOSSES = f"""
WITH attempts AS ({ATTEMPTS})
SELECT upper(trim(v.state)) AS state, count(*) AS affected,
    count(*) FILTER (NOT EXISTS (FROM attempts WHERE person_id = v.person_id AND state = v.state))
        AS uncounted
FROM ({ELIGIBLE_VOTERS}) v
WHERE EXISTS (
    FROM attempts
    WHERE person_id = v.person_id AND state <> v.state
        AND upper(trim(state)) = upper(trim(v.state))
)
GROUP BY 1
"""
