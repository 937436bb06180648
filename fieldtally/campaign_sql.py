"""DuckDB reference SQL for the shared derived tables, defined over views of the inputs.

This and the other ``*_sql`` modules provide a deliberately naive reference implementation of each
result under the ``AUTUMN_2020`` settings. The SQL is run only by the tests.
"""

STATE_COMMITTEES = """
SELECT * FROM (VALUES
    (56350, 'IA'), (56351, 'NV'), (56352, 'NH'), (56354, 'PA'), (57273, 'NC'), (60315, 'VA'),
    (62658, 'FL'), (62659, 'MI'), (62660, 'WI'), (64624, 'AZ'), (76878, 'ME')
) AS committees(committee_id, state)
"""

NAMED_VOTER_CONTACTS = """
SELECT c.*, t.channel, r.result
FROM voter_contacts c
LEFT JOIN contact_types t ON t.contact_type_id = c.contact_type_id
LEFT JOIN results r ON r.result_id = c.result_id
"""

NAMED_CRM_CONTACTS = f"""
SELECT c.*, coalesce(s.state, if(c.committee_id = 85292, 'DIST', 'OTHER')) AS state,
    t.channel, r.result
FROM crm_contacts c
LEFT JOIN ({STATE_COMMITTEES}) s ON s.committee_id = c.committee_id
LEFT JOIN contact_types t ON t.contact_type_id = c.contact_type_id
LEFT JOIN results r ON r.result_id = c.result_id
"""

VOTER_TOUCHES = f"""
SELECT contact_id, person_id, state, channel, result, contacted_at AS touched_at
FROM ({NAMED_VOTER_CONTACTS})
WHERE contacted_at >= DATE '2020-09-11' AND channel IN ('SMS Text', 'Phone')
"""

ATTEMPTS = f"""
SELECT person_id, state, channel, touched_at, count(*) FILTER (result = 'Canvassed') > 0 AS reached
FROM ({VOTER_TOUCHES})
WHERE person_id IS NOT NULL AND state IS NOT NULL
GROUP BY ALL
"""

QUALIFIES = """
question_id = 369282 AND answer_id IN (1519015, 1519016) AND responded_at >= DATE '2020-09-11'
"""

SUPPORTER_ANSWERS = f"""
SELECT DISTINCT person_id, state, responded_at
FROM voter_responses
WHERE person_id IS NOT NULL AND state IS NOT NULL AND {QUALIFIES}
"""

SUPPORT_ANSWERS = """
SELECT * FROM voter_responses
WHERE COLUMNS(*) IS NOT NULL AND question_id = 369282 AND responded_at >= DATE '2020-09-11'
"""

LATEST_SUPPORT_ANSWERS = f"""
SELECT DISTINCT ON (person_id, state) person_id, state, answer_id, responded_at
FROM ({SUPPORT_ANSWERS})
ORDER BY responded_at DESC, answer_id
"""

ELIGIBLE_ROWS = """
SELECT * FROM audience
WHERE CASE
    WHEN state IS DISTINCT FROM 'VA' THEN state IS NOT NULL
    WHEN segment IS DISTINCT FROM 'Registered Low Turnout' THEN segment IS NOT NULL
    ELSE district IN (2, 5, 7)
END
"""

ELIGIBLE_MEMBERS = f"""
SELECT DISTINCT person_id, state, segment FROM ({ELIGIBLE_ROWS}) WHERE person_id IS NOT NULL
"""

ELIGIBLE_VOTERS = f"SELECT DISTINCT person_id, state FROM ({ELIGIBLE_MEMBERS})"

CROSSWALK = """
SELECT DISTINCT external_id, person_id, state FROM audience
WHERE external_id IS NOT NULL AND person_id IS NOT NULL AND state IS NOT NULL
"""

TARGETS = """
SELECT DISTINCT person_id, export_date FROM target_exports
WHERE person_id IS NOT NULL AND subgroup = 'Tier 5: GOTV' AND export_date = DATE '2020-10-30'
"""

DRIVE_DAYS = """
SELECT day::DATE AS day
FROM generate_series(DATE '2020-09-11', DATE '2020-11-03', INTERVAL 1 DAY) AS days(day)
"""

UPDATE_TIME = "TIMESTAMP '2020-10-31 00:30:00'"
