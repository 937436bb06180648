"""DuckDB SQL equivalents of the voter funnel queries."""

from fieldtally.campaign_sql import ELIGIBLE_ROWS, SUPPORTER_ANSWERS, VOTER_TOUCHES
from fieldtally.plans.texting_sql import PLATFORM_TOUCHES

UNIFIED_TEXTS = f"""
SELECT person_id, state, result, touched_at FROM ({VOTER_TOUCHES})
WHERE channel = 'SMS Text' AND person_id IS NOT NULL AND state IS NOT NULL
UNION
{PLATFORM_TOUCHES}
"""

EVIDENCE_CTES = f"""
texts AS ({UNIFIED_TEXTS}),
calls AS (SELECT * FROM ({VOTER_TOUCHES}) WHERE channel = 'Phone'),
support AS (SELECT person_id, state, responded_at AS touched_at FROM ({SUPPORTER_ANSWERS}))
"""

_PLAIN_TEXT_CREDITS = """
SELECT person_id, state, 'text' AS method
FROM support SEMI JOIN texts USING (person_id, state, touched_at)
UNION
SELECT person_id, state, 'text' FROM texts
WHERE result = 'Pledge' AND touched_at >= DATE '2020-09-11'
"""

_SUPPORT_ON_CALLS = """
SELECT person_id, state, 'call' FROM support s SEMI JOIN calls USING (person_id, state, touched_at)
"""

ATTRIBUTE_VOTER_IDS = f"""
WITH {EVIDENCE_CTES}
{_PLAIN_TEXT_CREDITS}
UNION
SELECT person_id, state, 'text'
FROM (FROM texts WHERE result = 'Pledge')
SEMI JOIN (FROM voter_responses WHERE responded_at >= DATE '2020-09-11') USING (person_id, state)
UNION
{_SUPPORT_ON_CALLS}
WHERE EXISTS (
    FROM texts
    WHERE person_id = s.person_id AND state = s.state
        AND result IS DISTINCT FROM 'Pledge' AND touched_at IS DISTINCT FROM s.touched_at
)
"""

CORRECTED_CREDITS = (
    f"WITH {EVIDENCE_CTES} {_PLAIN_TEXT_CREDITS} UNION {_SUPPORT_ON_CALLS}"
)


def build_flags_sql(
    people_sql: str, evidence_ctes: str, credits_sql: str, text_reached: str
) -> str:
    """Build a query that adds the nine funnel flags to each row of ``people_sql``.

    ``evidence_ctes`` must define the ``texts`` and ``calls`` CTEs.
    """
    join_condition = "person_id = p.person_id AND state = p.state"
    return f"""
    WITH {evidence_ctes}, credits AS ({credits_sql}),
    by_channel AS (
        SELECT p,
            EXISTS (FROM texts WHERE {join_condition}) AS texted,
            EXISTS (FROM texts WHERE {join_condition} AND result IN ({text_reached})) AS t_canvassed,
            EXISTS (FROM calls WHERE {join_condition}) AS called,
            EXISTS (FROM calls WHERE {join_condition} AND result = 'Canvassed') AS c_canvassed,
            EXISTS (FROM credits WHERE {join_condition}) AS ids,
            EXISTS (FROM credits WHERE {join_condition} AND method = 'text') AS t_ids,
            EXISTS (FROM credits WHERE {join_condition} AND method = 'call') AS c_ids
        FROM ({people_sql}) p
    )
    SELECT unnest(p), texted OR called AS attempted, t_canvassed OR c_canvassed AS canvassed,
        * EXCLUDE (p)
    FROM by_channel
    """


def _build_eligible_flags_sql(credits_sql: str) -> str:
    people_sql = (
        f"SELECT DISTINCT person_id, state, segment, district FROM ({ELIGIBLE_ROWS})"
    )
    return build_flags_sql(
        people_sql, EVIDENCE_CTES, credits_sql, "'Canvassed', 'Pledge'"
    )


def _build_funnel_sql(credits_sql: str, counted: str) -> str:
    flags = "canvassed texted t_canvassed called c_canvassed ids t_ids c_ids".split()
    count_exprs = ", ".join(
        f"count(DISTINCT {counted}) FILTER ({flag}) AS {flag}" for flag in flags
    )
    return f"""
    SELECT label AS state, segment, count(DISTINCT {counted}) AS universe,
        count(DISTINCT voter) FILTER (attempted) AS attempted, {count_exprs}
    FROM (
        SELECT * EXCLUDE (state), unnest([left(state, 100), 'All States']) AS label,
            if(person_id IS NULL, NULL, (person_id, state)) AS voter
        FROM ({_build_eligible_flags_sql(credits_sql)})
    )
    GROUP BY label, segment
    """


ELIGIBLE_FLAGS = f"FROM ({_build_eligible_flags_sql(ATTRIBUTE_VOTER_IDS)}) WHERE person_id IS NOT NULL"

VOTER_PERSON_FLAGS = f"SELECT DISTINCT * EXCLUDE (district) FROM ({ELIGIBLE_FLAGS})"

VOTER_FUNNEL = _build_funnel_sql(ATTRIBUTE_VOTER_IDS, counted="person_id")

VOTER_STATE_ROWS = f"SELECT * FROM ({VOTER_FUNNEL}) WHERE state <> 'All States'"

VOTER_TOTAL_ROWS = f"SELECT * FROM ({VOTER_FUNNEL}) WHERE state = 'All States'"

VOTER_PROGRESS_CORRECTED = _build_funnel_sql(CORRECTED_CREDITS, counted="voter")

VOTER_PROGRESS_RECONFIGURED = (
    VOTER_FUNNEL.replace("'2020-09-11'", "'2020-10-05'")
    .replace("'Phone'", "'Walk'")
    .replace("369282", "402110")
    .replace("1519015, 1519016", "1700310, 1700311")
    .replace("'Pledge to vote?'", "'Do you have a plan for voting?'")
    .replace("'outreach'", "'partners'")
    .replace("'VA'", "'PA'")
    .replace("'Registered Low Turnout'", "'Newly Registered'")
    .replace("(2, 5, 7)", "(1, 2, 3)")
)

FUNNEL_RATES = f"""
WITH rates AS (
    SELECT state, segment,
        attempted / nullif(universe, 0) AS attempt_rate,
        canvassed / nullif(attempted, 0) AS reach_rate,
        t_canvassed / nullif(texted, 0) AS text_reach_rate,
        c_canvassed / nullif(called, 0) AS call_reach_rate,
        ids / nullif(attempted, 0) AS id_rate
    FROM ({VOTER_FUNNEL})
)
SELECT *,
    CASE WHEN state <> 'All States' AND attempt_rate IS NOT NULL THEN (
        SELECT 1 + count(*) FROM rates
        WHERE state <> 'All States' AND segment IS NOT DISTINCT FROM r.segment
            AND attempt_rate > r.attempt_rate
    )::INTEGER END AS coverage_rank
FROM rates r
"""

TOTALS_RECONCILIATION = f"""
SELECT segment, measure,
    max(people) FILTER (state = 'All States') AS reported_total,
    (sum(people) FILTER (state <> 'All States'))::BIGINT AS state_sum,
    state_sum - reported_total AS shortfall
FROM (
    UNPIVOT ({VOTER_FUNNEL}) ON COLUMNS(* EXCLUDE (state, segment)) INTO NAME measure VALUE people
)
GROUP BY segment, measure
"""

DISTRICT_FUNNEL_SUBTOTALS = f"""
SELECT
    CASE grouping(state, district, segment)
        WHEN 0 THEN 'state_district_segment' WHEN 1 THEN 'state_district'
        WHEN 2 THEN 'state_segment' WHEN 3 THEN 'state' WHEN 6 THEN 'segment' ELSE 'all'
    END AS grain,
    state, district, segment,
    count(DISTINCT (person_id, state)) AS universe,
    count(DISTINCT (person_id, state)) FILTER (attempted) AS attempted,
    count(DISTINCT (person_id, state)) FILTER (canvassed) AS canvassed,
    count(DISTINCT (person_id, state)) FILTER (ids) AS ids
FROM ({ELIGIBLE_FLAGS})
GROUP BY GROUPING SETS (
    (state, district, segment), (state, district), (state, segment), (state), (segment), ()
)
HAVING count(*) > 0
"""
