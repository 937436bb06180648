"""DuckDB SQL equivalent of identity clustering, computed as a transitive closure."""

IDENTITY_CLUSTERS = """
WITH RECURSIVE ids AS (
    SELECT DISTINCT * FROM message_attributes
    WHERE name IN ('voterbase_id', 'contact_id') AND value NOT IN ('', 'UNKNOWN')
),
links AS (
    SELECT DISTINCT a.name, a.value, b.name AS next_name, b.value AS next_value
    FROM ids a JOIN ids b USING (message_id)
),
reachable(external_id, name, value) AS (
    SELECT value, name, value FROM ids WHERE name = 'voterbase_id'
    UNION
    SELECT external_id, next_name, next_value FROM reachable JOIN links USING (name, value)
)
SELECT external_id, min(value) FILTER (name = 'voterbase_id') AS cluster_id,
    count(*) FILTER (name = 'voterbase_id') AS external_ids,
    count(*) FILTER (name = 'contact_id') AS contact_ids
FROM reachable
GROUP BY external_id
"""
