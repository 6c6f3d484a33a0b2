"""DuckDB SQL for the queries in ``preparation`` that do not use random sampling."""

from armslength.plans.inputs_sql import (
    IS_LATE,
    PARSED_LOANS,
    RAW,
    credit_stratum,
    add_scores,
)
from armslength.sources.tables import LOAN_COLUMNS

_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(line.fields[list_position(header.fields, '{col_name}')], '') AS {col_name}"
    for col_name in LOAN_COLUMNS
)
_FIELDS = """[
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)]"""

LOAN_FILE_INGEST = f"""
    WITH lines AS (
        SELECT *, {_FIELDS} AS fields, line_no = min(line_no) OVER (PARTITION BY file_name) AS first
        FROM loan_file_lines)
    SELECT file_name, {_COLUMNS_BY_HEADER}
    FROM lines AS line JOIN lines AS header USING (file_name)
    WHERE header.first AND NOT line.first AND trim(line.line_text, ' ') <> ''
        AND list_has_all(header.fields, {list(LOAN_COLUMNS)})"""

STAGE_COUNTS = f"""
    SELECT unnest(['loaded', 'cohort', 'final']) AS stage,
        unnest([loaded, cohort, cohort + least(cohort, 40)]) AS n
    FROM (
        SELECT count(*) AS loaded, count(*) FILTER ({IS_LATE}) AS cohort
        FROM ({LOAN_FILE_INGEST}))"""

LATE_COHORT = f"""
    SELECT * REPLACE (coalesce(recoveries, 0) AS recoveries),
        {credit_stratum("fico_range_low")} AS fico_bucket
    FROM ({PARSED_LOANS}) WHERE {IS_LATE}"""

OUTCOME_SCORECARDS = f"""
    SELECT borrower_id, fico_bucket, payment_score, severe_score FROM ({add_scores(RAW)})"""
