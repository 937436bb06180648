"""DuckDB SQL equivalents of the target list queries."""

from fieldtally.campaign_sql import TARGETS

_MEMBERS_AND_DAYS_CTES = """
members AS (SELECT DISTINCT * FROM target_exports WHERE COLUMNS(*) IS NOT NULL),
days AS (
    SELECT export_date, lag(export_date) OVER (ORDER BY export_date) AS previous_date
    FROM members GROUP BY export_date
)
"""

TARGET_LIST_CHURN = f"""
WITH {_MEMBERS_AND_DAYS_CTES},
present AS (SELECT *, true AS is_member FROM members JOIN days USING (export_date)),
past AS (
    SELECT person_id, subgroup, days.*, true AS was_member
    FROM members JOIN days ON members.export_date = days.previous_date
)
SELECT export_date, subgroup, previous_date,
    count(*) FILTER (is_member AND was_member) AS stayed,
    count(*) FILTER (was_member IS NULL) AS joined,
    count(*) FILTER (is_member IS NULL) AS dropped,
    count(*) FILTER (was_member IS NULL AND was_listed) AS moved_in
FROM (FROM present FULL JOIN past USING (person_id, subgroup, export_date, previous_date))
LEFT JOIN (SELECT DISTINCT person_id, export_date, true AS was_listed FROM past)
    USING (person_id, export_date)
WHERE previous_date IS NOT NULL
GROUP BY ALL
"""

TARGET_MEMBERSHIP_SPELLS = f"""
WITH {_MEMBERS_AND_DAYS_CTES},
starts AS (
    SELECT m.* FROM members m JOIN days USING (export_date)
    WHERE NOT EXISTS (
        FROM members
        WHERE person_id = m.person_id AND subgroup = m.subgroup AND export_date = previous_date
    )
)
SELECT m.person_id, m.subgroup, s.export_date AS first_date, max(m.export_date) AS last_date,
    count(*) AS exports, last_date = (SELECT max(export_date) FROM days) AS is_current
FROM members m
ASOF JOIN starts s
    ON m.person_id = s.person_id AND m.subgroup = s.subgroup AND m.export_date >= s.export_date
GROUP BY m.person_id, m.subgroup, s.export_date
"""

TODAYS_SUBGROUP_SIZES = """
SELECT export_date, subgroup, count(DISTINCT person_id) AS people
FROM target_exports WHERE export_date = DATE '2020-10-30' GROUP BY ALL
"""

TODAYS_LIST_SUMMARY = """
SELECT export_date, if(grouping(subgroup) = 1, 'All Subgroups', subgroup) AS subgroup,
    count(DISTINCT person_id) AS people
FROM target_exports e WHERE export_date = DATE '2020-10-30'
GROUP BY export_date, ROLLUP (e.subgroup)
"""

OTHER_SUBGROUP_EXPORTS = """
SELECT * FROM target_exports WHERE export_date = DATE '2020-10-30' AND subgroup <> 'Tier 5: GOTV'
"""

TARGET_CONTACT_HISTORY = (
    f"SELECT * FROM crm_contacts SEMI JOIN ({TARGETS}) USING (person_id)"
)

_LAST_CONTACT = (
    "(SELECT max(contacted_at) FROM crm_contacts WHERE person_id = p.person_id)"
)
_LAST_RESPONSE = (
    "(SELECT max(responded_at) FROM crm_responses WHERE person_id = p.person_id)"
)

TARGET_ACTIVITY = f"""
SELECT person_id, {_LAST_CONTACT} AS last_contacted_at, {_LAST_RESPONSE} AS last_responded_at
FROM ({TARGETS}) p
"""

CRM_LAST_SEEN = f"""
SELECT person_id, coalesce({_LAST_RESPONSE}, {_LAST_CONTACT}) AS seen_at
FROM (SELECT person_id FROM crm_contacts UNION SELECT person_id FROM crm_responses) p
WHERE person_id IS NOT NULL
"""
