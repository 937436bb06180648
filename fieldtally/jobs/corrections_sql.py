"""DuckDB reference SQL for the latest version of each contact."""

CURRENT_CONTACTS = """
SELECT *, min(loaded_at) OVER (PARTITION BY contact_id) AS first_loaded_at
FROM voter_contacts
QUALIFY 1 = row_number() OVER (
    PARTITION BY contact_id
    ORDER BY loaded_at DESC, result_id DESC NULLS LAST, contacted_at DESC NULLS LAST,
        contact_type_id DESC NULLS LAST, person_id DESC NULLS LAST, state DESC NULLS LAST
)
"""
