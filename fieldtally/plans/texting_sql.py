"""DuckDB SQL equivalents of the texting platform queries."""

from fieldtally.campaign_sql import ATTEMPTS, CROSSWALK

SCOPE_MESSAGES = """
SELECT *, string_split(import_source, '/')[1] AS folder FROM messages
WHERE sent_at >= DATE '2020-09-11' AND lower(folder) = 'outreach'
"""

EXTERNAL_IDS = """
SELECT DISTINCT message_id, value AS external_id FROM message_attributes
WHERE name = 'voterbase_id' AND value IS NOT NULL
"""

CONTACT_IDS = """
SELECT DISTINCT message_id, value AS contact_id FROM message_attributes
WHERE name = 'contact_id' AND value IS NOT NULL
"""

EXTRACT_ATTRIBUTES = f"""
SELECT DISTINCT message_id, external_id, contact_id
FROM messages
LEFT JOIN ({EXTERNAL_IDS}) USING (message_id)
LEFT JOIN ({CONTACT_IDS}) USING (message_id)
"""

RESOLVED_MESSAGES = f"""
SELECT * FROM ({SCOPE_MESSAGES})
JOIN ({EXTERNAL_IDS}) USING (message_id)
JOIN ({CROSSWALK}) USING (external_id)
"""

RESOLVE_IDENTITY = f"""
SELECT DISTINCT message_id, external_id, person_id, state FROM ({RESOLVED_MESSAGES})
"""

CLASSIFY_ANSWERS = """
SELECT contact_id, first_name, question, response, updated_at::DATE AS answered_on,
    CASE
        WHEN response IS NULL THEN NULL
        WHEN response <> 'Yes' THEN 'Canvassed'
        WHEN question IS NULL THEN NULL
        ELSE if(question = 'Pledge to vote?', 'Pledge', 'Canvassed')
    END AS result
FROM message_surveys
"""

TOUCHES_BY_LIST = f"""
SELECT import_source, person_id, state, result, answered_on::TIMESTAMP AS touched_at
FROM (
    SELECT DISTINCT import_source, person_id, state, contact_id, first_name
    FROM ({RESOLVED_MESSAGES}) JOIN ({CONTACT_IDS}) USING (message_id)
)
JOIN (SELECT DISTINCT * FROM ({CLASSIFY_ANSWERS})) USING (contact_id, first_name)
UNION
SELECT import_source, person_id, state, NULL, NULL FROM ({RESOLVED_MESSAGES})
"""

PLATFORM_TOUCHES = f"SELECT DISTINCT * EXCLUDE (import_source) FROM ({TOUCHES_BY_LIST})"

IMPORT_LIST_YIELD = f"""
WITH touches AS ({TOUCHES_BY_LIST}), resolved AS ({RESOLVED_MESSAGES})
SELECT import_source, count(DISTINCT message_id) AS messages,
    (SELECT count(DISTINCT message_id) FROM resolved WHERE import_source = m.import_source)
        AS resolved_messages,
    (SELECT count(DISTINCT (person_id, state)) FROM touches WHERE import_source = m.import_source)
        AS people,
    (SELECT count(DISTINCT (person_id, state)) FROM touches
        WHERE import_source = m.import_source AND result IN ('Canvassed', 'Pledge')) AS canvassed,
    (SELECT count(DISTINCT (person_id, state)) FROM touches
        WHERE import_source = m.import_source AND result = 'Pledge') AS pledged
FROM ({SCOPE_MESSAGES}) m
GROUP BY import_source
"""

UNMATCHED_PLATFORM_ANSWERS = f"""
WITH known AS (SELECT * FROM messages JOIN ({CONTACT_IDS}) USING (message_id)),
scoped AS (SELECT * FROM ({SCOPE_MESSAGES}) JOIN ({CONTACT_IDS}) USING (message_id)),
resolved AS (SELECT * FROM ({RESOLVED_MESSAGES}) JOIN ({CONTACT_IDS}) USING (message_id))
SELECT DISTINCT *,
    CASE
        WHEN NOT EXISTS (FROM known WHERE contact_id = a.contact_id) THEN 'unknown_contact'
        WHEN NOT EXISTS (FROM scoped WHERE contact_id = a.contact_id) THEN 'out_of_scope'
        WHEN NOT EXISTS (FROM scoped WHERE contact_id = a.contact_id AND first_name = a.first_name)
            THEN 'name_mismatch'
        ELSE 'unresolved_person'
    END AS reason
FROM message_surveys a
WHERE NOT EXISTS (FROM resolved WHERE contact_id = a.contact_id AND first_name = a.first_name)
"""

DAYS_LOGGED = f"""
SELECT DISTINCT person_id, state, touched_at::DATE AS day FROM ({ATTEMPTS})
WHERE channel = 'SMS Text'
"""

DAYS_MESSAGED = (
    f"SELECT DISTINCT person_id, state, sent_at::DATE AS day FROM ({RESOLVED_MESSAGES})"
)

DAYS_TEXTED = f"{DAYS_LOGGED} UNION {DAYS_MESSAGED}"

TEXT_FEED_RECONCILIATION = f"""
SELECT state, day,
    count(*) FILTER (messaged.day IS NULL) AS log_only,
    count(*) FILTER (logged.day IS NULL) AS platform_only,
    count(*) FILTER (logged.day = messaged.day) AS in_both
FROM ({DAYS_LOGGED}) logged FULL JOIN ({DAYS_MESSAGED}) messaged USING (person_id, state, day)
GROUP BY ALL
"""

IMPORT_FOLDER_VOLUMES = """
SELECT string_split(import_source, '/')[1] AS folder, count(*) AS message_rows,
    count(DISTINCT import_source) AS lists
FROM messages GROUP BY ALL
"""

OWN_FOLDER_SPELLINGS = (
    f"SELECT * FROM ({IMPORT_FOLDER_VOLUMES}) WHERE lower(folder) = 'outreach'"
)

CUTOFF_PREVIEW = """
SELECT string_split(import_source, '/')[1] AS folder,
    count(*) FILTER (sent_at >= DATE '2020-09-11') AS kept, count(*) - kept AS dropped,
    DATE '2020-09-11' AS cutoff
FROM messages GROUP BY folder
"""

MESSAGE_DETAILS = f"""
SELECT message_id, min(sent_at) AS sent_at, name, value
FROM ({SCOPE_MESSAGES}) LEFT JOIN message_attributes USING (message_id)
GROUP BY ALL
"""

ATTRIBUTES_BY_EXTERNAL_ID = f"""
SELECT DISTINCT message_id, name, value, external_id
FROM message_attributes LEFT JOIN ({EXTERNAL_IDS}) USING (message_id)
"""

ATTRIBUTE_ANSWER_COUNTS = """
SELECT *,
    if(name = 'contact_id',
        nullif((SELECT count(*) FROM message_surveys WHERE contact_id = value), 0), NULL) AS answers
FROM message_attributes
"""

MANGLED_CONTACT_IDS = f"""
SELECT contact_id, try_cast(contact_id AS BIGINT)::VARCHAR AS repaired_id, count(*) AS answers
FROM message_surveys
WHERE regexp_full_match(contact_id, ' *[0-9]+([.]0*)? *')
    AND repaired_id <> contact_id AND repaired_id IN (SELECT contact_id FROM ({CONTACT_IDS}))
GROUP BY ALL
"""
