"""DuckDB reference SQL for the CRM funnel queries."""

from fieldtally.campaign_sql import (
    NAMED_CRM_CONTACTS,
    QUALIFIES,
    STATE_COMMITTEES,
    TARGETS,
)
from fieldtally.plans.voter_report_sql import build_flags_sql

CRM_CHANNEL_TOUCHES = f"""
SELECT contact_id, person_id, state, channel, result, contacted_at AS touched_at
FROM ({NAMED_CRM_CONTACTS})
WHERE contacted_at >= DATE '2020-09-11' AND channel IN ('SMS Text', 'Phone')
"""

SNAPSHOT_AUDIENCE = f"""
SELECT DISTINCT person_id, state, export_date
FROM ({TARGETS})
JOIN crm_contacts USING (person_id)
JOIN ({STATE_COMMITTEES}) USING (committee_id)
"""

EVIDENCE_CTES = f"""
texts AS (SELECT * FROM ({CRM_CHANNEL_TOUCHES}) WHERE channel = 'SMS Text'),
calls AS (SELECT * FROM ({CRM_CHANNEL_TOUCHES}) WHERE channel = 'Phone'),
support AS (SELECT person_id, responded_at AS touched_at FROM crm_responses WHERE {QUALIFIES})
"""

TEXT_CREDIT_MOVES = f"""
WITH {EVIDENCE_CTES}
SELECT DISTINCT person_id, state AS from_state, ifnull(calling_state, state) AS to_state
FROM (FROM texts SEMI JOIN support USING (person_id, touched_at))
LEFT JOIN (SELECT DISTINCT person_id, state AS calling_state FROM calls) USING (person_id)
"""

ATTRIBUTE_CRM_IDS = f"""
WITH {EVIDENCE_CTES}
SELECT person_id, to_state AS state, 'text' AS method FROM ({TEXT_CREDIT_MOVES})
UNION
SELECT person_id, state, 'call' FROM calls c SEMI JOIN support USING (person_id, touched_at)
WHERE EXISTS (FROM texts WHERE person_id = c.person_id AND touched_at <> c.touched_at)
"""

CORRECTED_CREDITS = f"""
WITH {EVIDENCE_CTES}
SELECT person_id, state, if(channel = 'Phone', 'call', 'text') AS method
FROM ({CRM_CHANNEL_TOUCHES}) SEMI JOIN support USING (person_id, touched_at)
"""


def _build_target_flags_sql(credits_sql: str) -> str:
    targets_sql = f"SELECT person_id, state FROM ({SNAPSHOT_AUDIENCE})"
    return build_flags_sql(
        targets_sql, EVIDENCE_CTES, credits_sql, text_reached="'Canvassed'"
    )


def _build_funnel_sql(credits_sql: str) -> str:
    return f"""
    SELECT label AS state, count(*) AS universe,
        count_if(COLUMNS(* EXCLUDE (label, person_id, state)))::BIGINT
    FROM (SELECT *, unnest([state, 'All States']) AS label FROM ({_build_target_flags_sql(credits_sql)}))
    GROUP BY label
    """


CRM_PERSON_FLAGS = _build_target_flags_sql(ATTRIBUTE_CRM_IDS)

CRM_FUNNEL = _build_funnel_sql(ATTRIBUTE_CRM_IDS)

CRM_PROGRESS_CORRECTED = _build_funnel_sql(CORRECTED_CREDITS)

CRM_CREDIT_MOVEMENT = f"""
SELECT from_state, to_state, count(*) AS people, count(shown.person_id) AS reported
FROM ({TEXT_CREDIT_MOVES}) moves
LEFT JOIN ({SNAPSHOT_AUDIENCE}) shown ON shown.person_id = moves.person_id AND state = to_state
GROUP BY ALL
"""

UNPLACED_TARGETS = f"""
SELECT person_id, if(count(contact_id) = 0, 'never_contacted', 'no_state_committee') AS reason,
    count(DISTINCT contact_id) AS contacts, max(contacted_at) AS last_contacted_at
FROM ({TARGETS}) LEFT JOIN crm_contacts USING (person_id)
WHERE person_id NOT IN (SELECT person_id FROM ({SNAPSHOT_AUDIENCE}))
GROUP BY person_id
"""

COMMITTEE_OVERLAP = """
WITH reach AS (
    SELECT committee_id, person_id, count(*) OVER (PARTITION BY committee_id) AS people
    FROM crm_contacts WHERE committee_id IS NOT NULL AND person_id IS NOT NULL
    GROUP BY committee_id, person_id
)
SELECT a.committee_id AS committee_a, b.committee_id AS committee_b,
    a.people AS people_a, b.people AS people_b, count(*) AS shared,
    shared / (people_a + people_b - shared) AS jaccard
FROM reach a JOIN reach b ON a.person_id = b.person_id AND a.committee_id < b.committee_id
GROUP BY committee_a, committee_b, people_a, people_b
"""

COMMITTEE_VOLUMES = f"""
SELECT committee_id, state, count(*) AS contact_rows FROM ({NAMED_CRM_CONTACTS}) GROUP BY ALL
"""

STATE_COMMITTEE_CONTACTS = f"""
SELECT * FROM crm_contacts SEMI JOIN ({STATE_COMMITTEES}) USING (committee_id)
"""

STATELESS_CONTACTS = f"""
SELECT * EXCLUDE (channel, result) FROM ({NAMED_CRM_CONTACTS}) WHERE state IN ('DIST', 'OTHER')
"""
