"""DuckDB SQL equivalents of the voter and CRM progress reports."""

from fieldtally.campaign_sql import UPDATE_TIME
from fieldtally.plans.audience_sql import SHEET_SORT_ORDER
from fieldtally.plans.crm_report_sql import CRM_FUNNEL
from fieldtally.plans.voter_report_sql import VOTER_FUNNEL

VOTER_PROGRESS = f"""
SELECT state, segment, state || segment AS lookup, * EXCLUDE (state, segment),
    {UPDATE_TIME} AS update_time
FROM ({VOTER_FUNNEL})
"""

CRM_PROGRESS = f"""
SELECT state, 'EA' AS segment, * EXCLUDE (state), {UPDATE_TIME} AS update_time FROM ({CRM_FUNNEL})
"""

REFRESH_PROGRESS_REPORTS = f"""
SELECT report,
    (row_number() OVER (PARTITION BY report ORDER BY {SHEET_SORT_ORDER}))::INTEGER AS position,
    * EXCLUDE (report)
FROM (
    SELECT 'voter' AS report, * FROM ({VOTER_PROGRESS})
    UNION ALL BY NAME
    SELECT 'crm' AS report, * FROM ({CRM_PROGRESS})
)
"""
