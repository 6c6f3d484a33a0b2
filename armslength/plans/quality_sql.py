"""DuckDB SQL for the queries in ``quality``."""

from armslength.plans.inputs_sql import (
    COHORT_MONTH,
    NORMALIZED_ARM,
    DEDUP_ORDER,
    RAW,
    STAGED,
    TWO_ARMS,
    parse_number,
)

DATA_TESTS = " UNION ALL ".join(
    f"""
    SELECT *, failures = 0 AS passed FROM (
        SELECT '{layer}' AS layer,
            unnest(['unique_borrower_id', 'not_null_borrower_id', 'accepted_experiment_group'])
                AS test_name,
            unnest([
                count(DISTINCT borrower_id) FILTER (copies > 1),
                count(*) - count(borrower_id),
                count(DISTINCT experiment_group) FILTER (experiment_group NOT IN ({TWO_ARMS}))
            ]) AS failures
        FROM (SELECT *, count(*) OVER (PARTITION BY borrower_id) AS copies FROM ({layer_sql})))"""
    for layer, layer_sql in (("raw", RAW), ("staging", STAGED))
)

CHECK_UNIQUE = """
    SELECT borrower_id, count(*) AS n_rows FROM raw_experiment_events
    GROUP BY borrower_id HAVING count(borrower_id) > 1"""

CHECK_NOT_NULL = f"{RAW} WHERE borrower_id IS NULL"

CHECK_ACCEPTED_VALUES = f"""
    SELECT experiment_group, count(*) AS n_rows FROM raw_experiment_events
    WHERE experiment_group NOT IN ({TWO_ARMS}) GROUP BY experiment_group"""

DEFECT_PROFILE = f"""
    SELECT count(*) AS total_rows, count(borrower_id) - count(DISTINCT borrower_id) AS surplus_rows,
        count(*) - count(borrower_id) AS null_id_rows,
        count(*) - count(credit_score + loan_balance + annual_income) AS null_field_rows,
        count(*) - count(*) FILTER (experiment_group IN ({TWO_ARMS})) AS malformed_label_rows,
        count(*) FILTER (experiment_group <> {NORMALIZED_ARM} AND {NORMALIZED_ARM} IN ({TWO_ARMS}))
            AS repairable_label_rows
    FROM raw_experiment_events"""

COERCION_AUDIT = " UNION ALL ".join(
    f"""(
    WITH parsed AS (SELECT {col_name} AS text, {parse_number(source_expr)} AS x FROM loans)
    SELECT '{col_name}' AS column_name, count(*) - count(text) AS n_missing, count(x) AS n_parsed,
        count(text) - count(x) AS n_rejected, min(x) AS min_value, max(x) AS max_value,
        (SELECT text FROM parsed WHERE text IS NOT NULL AND x IS NULL
         GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS top_rejected
    FROM parsed)"""
    for col_name, source_expr in (
        ("loan_amnt", "loan_amnt"),
        ("int_rate", "replace(int_rate, '%', '')"),
        ("dti", "dti"),
        ("fico_range_low", "fico_range_low"),
        ("annual_inc", "annual_inc"),
        ("delinq_2yrs", "delinq_2yrs"),
        ("recoveries", "recoveries"),
    )
)

STAGING_QUARANTINE = f"""
    SELECT * FROM (
        SELECT *, CASE
            WHEN borrower_id IS NULL THEN 'null_id'
            WHEN row_number() OVER (PARTITION BY borrower_id ORDER BY {DEDUP_ORDER}) > 1
                THEN 'superseded'
            WHEN loan_balance IS NULL THEN 'null_balance'
            WHEN credit_score IS NULL THEN 'null_score'
            WHEN coalesce({NORMALIZED_ARM}, '') NOT IN ({TWO_ARMS}) THEN 'bad_label' END AS reason
        FROM raw_experiment_events)
    WHERE reason IS NOT NULL"""

DEDUP_LATEST_BY_MONTH = f"""
    SELECT *, cohort_date IS DISTINCT FROM max(cohort_date) OVER (PARTITION BY borrower_id)
        AS differs_from_text
    FROM (SELECT *, {COHORT_MONTH} AS cohort_month FROM raw_experiment_events)
    WHERE borrower_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY borrower_id ORDER BY cohort_month DESC NULLS LAST, {DEDUP_ORDER}) = 1"""
