"""DuckDB SQL for the cleaned inputs and the formulas that the other ``*_sql`` modules build on.

These queries favour simplicity (one window, a plain join) over scalability and define their own
constants, so that they serve as an independent check of the Spark code.
"""

EVENT_COLUMNS = """
    borrower_id, loan_balance, loan_status, int_rate, debt_to_income, credit_score, annual_income,
    prior_delinquency, recovery_amount, state, cohort_date, experiment_group, payment_made_flag,
    rolled_to_severe"""

DEDUP_ORDER = """
    cohort_date DESC NULLS LAST, loan_balance NULLS LAST, loan_status NULLS LAST,
    int_rate NULLS LAST, debt_to_income NULLS LAST, credit_score NULLS LAST,
    annual_income NULLS LAST, prior_delinquency NULLS LAST, recovery_amount NULLS LAST,
    state NULLS LAST, experiment_group NULLS LAST, payment_made_flag NULLS LAST,
    rolled_to_severe NULLS LAST"""

NORMALIZED_ARM = "trim(lower(experiment_group), ' ')"
TWO_ARMS = "'control', 'treatment'"
CONTROL_FILTER = "FILTER (experiment_group = 'control')"
TREATMENT_FILTER = "FILTER (experiment_group = 'treatment')"


def parse_number(text: str) -> str:
    """Build SQL that parses ``text`` as a finite decimal number, or NULL if it is invalid."""
    value = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def round_half_up(value: str, scale: int) -> str:
    """Build SQL that rounds the decimal representation of ``value``, with ties away from zero."""
    return f"CAST(round(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 22)), {scale}) AS DOUBLE)"


def two_sided_p_value(z: str) -> str:
    """Build SQL for the two-sided p-value of ``z``, using Simpson's rule on the normal density."""
    step = f"(0.05 / (abs({z}) + 5))"
    return f"""least(1, sqrt(2 / pi()) * {step} / 3 * list_sum([
        if(i IN (0, 1000), 1, 2 + 2 * (i % 2)) * exp(-pow(abs({z}) + i * {step}, 2) / 2)
        FOR i IN range(1001)])) + 0 * {z}"""


def deduplicate_rows(relation: str, key: str = "borrower_id") -> str:
    """Build SQL that keeps the first row per ``key`` in ``DEDUP_ORDER``, dropping null borrower IDs."""
    return f"""
    SELECT * FROM {relation} WHERE borrower_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {DEDUP_ORDER}) = 1"""


def clean_rows(query: str, arms: str = TWO_ARMS) -> str:
    """Build SQL that filters ``query`` to valid rows and normalizes them."""
    return f"""
    SELECT * REPLACE ({NORMALIZED_ARM} AS experiment_group, coalesce(recovery_amount, 0) AS recovery_amount)
    FROM ({query})
    WHERE loan_balance + credit_score IS NOT NULL AND {NORMALIZED_ARM} IN ({arms})"""


def add_segments(query: str) -> str:
    """Build SQL that adds the FICO tier, balance tier and risk flag to ``query``."""
    return f"""
    SELECT *,
        if(credit_score >= 670, if(credit_score >= 750, 'Prime', 'Near-Prime'), 'Subprime')
            AS fico_tier,
        if(loan_balance >= 10000,
           if(loan_balance >= 25000, 'High Balance (25K+)', 'Mid Balance (10-25K)'),
           'Low Balance (<10K)') AS balance_tier,
        if(credit_score < 620 OR debt_to_income > 35 OR prior_delinquency > 2, 1, 0)
            AS high_risk_flag
    FROM ({query})"""


def enrich_rows(query: str) -> str:
    """Build SQL that adds the ``add_segments`` columns and effective recovery to ``query``."""
    return f"""
    SELECT *, if(payment_made_flag = 1, recovery_amount, 0) AS effective_recovery
    FROM ({add_segments(query)})"""


def add_scores(query: str) -> str:
    """Build SQL that adds the credit stratum and both scorecard scores to ``query``."""
    return f"""
    SELECT *, {credit_stratum("credit_score")} AS fico_bucket,
        coalesce({NORMALIZED_ARM} = 'treatment', false) AS treated,
        CAST(CASE fico_bucket WHEN 'prime' THEN 0.55 WHEN 'near_prime' THEN 0.47 ELSE 0.40 END
             + if(treated, 0.08, 0) - if(loan_balance > 20000, 0.05, 0) AS DOUBLE) AS payment_score,
        CAST(if(payment_made_flag = 1, 0.02,
                if(fico_bucket = 'subprime', 0.45, 0.30) - if(treated, 0.03, 0)) AS DOUBLE)
            AS severe_score
    FROM ({query})"""


def credit_stratum(score: str) -> str:
    """Build SQL that maps ``score`` to its assignment stratum."""
    return f"""CASE WHEN {score} < 670 THEN 'subprime' WHEN {score} < 750 THEN 'near_prime'
        WHEN {score} >= 750 THEN 'prime' ELSE 'unknown' END"""


def compute_results(query: str, by: str = "", z_crit: str = "1.96") -> str:
    """Build SQL for the unrounded experiment results of ``query``, optionally grouped on ``by``."""
    keys = f"{by}," if by else ""
    return f"""
    SELECT {keys} n0 AS n_ctrl, n1 AS n_trt, x0 AS conv_ctrl, x1 AS conv_trt,
        r0 AS payment_rate_control, r1 AS payment_rate_treatment, r1 - r0 AS absolute_lift,
        (r1 - r0) / nullif(r0, 0) AS relative_lift_pct, z AS z_score,
        if(abs(z) > {z_crit}, 'YES', 'NO') AS statistically_significant,
        r1 - r0 - {z_crit} * se AS ci_lower, r1 - r0 + {z_crit} * se AS ci_upper,
        s0 AS severe_rate_control, s1 AS severe_rate_treatment,
        m0 / n0 AS avg_recovery_ctrl, m1 / n1 AS avg_recovery_trt,
        m0 AS total_recovery_ctrl, m1 AS total_recovery_trt,
        CASE WHEN z < -{z_crit} THEN 'DO NOT SHIP'
             WHEN z > {z_crit} AND s1 <= 1.05 * s0 THEN 'SHIP IT' ELSE 'RUN LONGER' END AS verdict
    FROM (
        SELECT *, (x0 + x1) / (n0 + n1) AS p, sqrt(p * (1 - p) * (1 / n0 + 1 / n1)) AS se,
            (r1 - r0) / nullif(se, 0) AS z
        FROM (
            SELECT {keys} nullif(count(*) {CONTROL_FILTER}, 0) AS n0, nullif(count(*) {TREATMENT_FILTER}, 0) AS n1,
                CAST(sum(payment_made_flag) {CONTROL_FILTER} AS BIGINT) AS x0,
                CAST(sum(payment_made_flag) {TREATMENT_FILTER} AS BIGINT) AS x1,
                x0 / count(payment_made_flag) {CONTROL_FILTER} AS r0,
                x1 / count(payment_made_flag) {TREATMENT_FILTER} AS r1,
                sum(rolled_to_severe) {CONTROL_FILTER} / count(rolled_to_severe) {CONTROL_FILTER} AS s0,
                sum(rolled_to_severe) {TREATMENT_FILTER} / count(rolled_to_severe) {TREATMENT_FILTER} AS s1,
                fsum(effective_recovery) {CONTROL_FILTER} AS m0, fsum(effective_recovery) {TREATMENT_FILTER} AS m1
            FROM ({query}) {f"GROUP BY {by}" if by else ""}))"""


def round_results(query: str) -> str:
    """Build SQL that rounds a ``compute_results`` query to its published precision."""
    rate_cols = """payment_rate_control payment_rate_treatment absolute_lift relative_lift_pct z_score
        ci_lower ci_upper severe_rate_control severe_rate_treatment"""
    amount_cols = (
        "avg_recovery_ctrl avg_recovery_trt total_recovery_ctrl total_recovery_trt"
    )
    scales = dict.fromkeys(rate_cols.split(), 4) | dict.fromkeys(amount_cols.split(), 2)
    columns = ", ".join(
        f"{round_half_up(name, n)} AS {name}" for name, n in scales.items()
    )
    return f"SELECT * REPLACE ({columns}) FROM ({query})"


def rates(query: str, by: str) -> str:
    """Build SQL for arm sizes, payers, rates, lift ``d`` and its variance ``v`` on non-null outcomes."""
    return f"""
    SELECT *, r1 - r0 AS d, r0 * (1 - r0) / n0 + r1 * (1 - r1) / n1 AS v
    FROM (
        SELECT {by}, count(*) {CONTROL_FILTER} AS n0, count(*) {TREATMENT_FILTER} AS n1,
            sum(payment_made_flag) {CONTROL_FILTER} AS x0, sum(payment_made_flag) {TREATMENT_FILTER} AS x1,
            x0 / n0 AS r0, x1 / n1 AS r1
        FROM ({query}) WHERE payment_made_flag IS NOT NULL GROUP BY {by})"""


RAW = "SELECT * FROM raw_experiment_events"
STAGED = clean_rows(deduplicate_rows("raw_experiment_events"))
METRICS = enrich_rows(STAGED)

ARCHIVE_DEDUPLICATED = deduplicate_rows("archived_events", "experiment_id, borrower_id")
ARCHIVE_METRICS = enrich_rows(clean_rows(ARCHIVE_DEDUPLICATED))
ARCHIVE_RESULTS = compute_results(ARCHIVE_METRICS, "experiment_id")

PARSED_LOANS = f"""
    SELECT id, {parse_number("loan_amnt")} AS loan_amnt, loan_status,
        {parse_number("replace(int_rate, '%', '')")} AS int_rate, {parse_number("dti")} AS dti,
        {parse_number("fico_range_low")} AS fico_range_low, {parse_number("annual_inc")} AS annual_inc,
        {parse_number("delinq_2yrs")} AS delinq_2yrs, {parse_number("recoveries")} AS recoveries,
        addr_state, issue_d
    FROM loans"""
IS_LATE = "loan_status IN ('Late (16-30 days)', 'Late (31-120 days)')"

COHORT_MONTH = """
    CASE WHEN regexp_full_match(cohort_date, '[A-Z][a-z]{2}-[0-9]{4}') AND cohort_date[5:] >= '1900'
         THEN CAST(try_strptime(cohort_date, '%b-%Y') AS DATE) END"""

ENROLLMENTS = f"""
    SELECT experiment_id, borrower_id, arm AS experiment_group, assigned_at,
        assigned_at + to_days(window_days) AS window_end,
        min(arm) OVER everything <> max(arm) OVER everything AS switched
    FROM (SELECT *, {NORMALIZED_ARM} AS arm FROM assignments) JOIN experiments USING (experiment_id)
    WHERE borrower_id IS NOT NULL AND arm IN ({TWO_ARMS})
    WINDOW everything AS (PARTITION BY experiment_id, borrower_id)
    QUALIFY row_number() OVER (everything ORDER BY assigned_at, arm) = 1"""

COUNTED_PAYMENTS = f"""
    SELECT * FROM ({ENROLLMENTS}) JOIN (SELECT DISTINCT * FROM payments) USING (borrower_id)
    WHERE amount > 0 AND paid_at >= assigned_at AND paid_at < window_end"""
