"""DuckDB SQL for the queries in ``running``."""

from armslength.plans.inputs_sql import (
    CONTROL_FILTER,
    COUNTED_PAYMENTS,
    ENROLLMENTS,
    IS_LATE,
    METRICS,
    TREATMENT_FILTER,
    rates,
    compute_results,
)

FIRST_ASSIGNMENTS = ENROLLMENTS

_PAYMENT_OUTCOMES = f"""
    SELECT e.*, CAST(first_paid_at IS NOT NULL AS INTEGER) AS payment_made_flag, first_paid_at,
        coalesce(total, 0) AS recovery_amount
    FROM ({ENROLLMENTS}) AS e LEFT JOIN (
        SELECT experiment_id, borrower_id, min(paid_at) AS first_paid_at, sum(amount) AS total
        FROM ({COUNTED_PAYMENTS}) GROUP BY experiment_id, borrower_id
    ) USING (experiment_id, borrower_id)"""
_LOG_END = "(SELECT max(paid_at) FROM payments)"
_ENROLLMENT_MESSAGES = """
    FROM outreach_messages AS m
    WHERE m.experiment_id = e.experiment_id AND m.borrower_id = e.borrower_id
        AND sent_at >= assigned_at AND sent_at < window_end"""

WINDOW_OUTCOMES = f"""
    SELECT experiment_id, borrower_id, experiment_group, payment_made_flag, first_paid_at,
        recovery_amount,
        (SELECT CAST(max(days_past_due) >= 60 AS INTEGER) FROM arrears_snapshots AS s
         WHERE s.borrower_id = e.borrower_id AND CAST(snapshot_date AS TIMESTAMP) >= assigned_at
            AND CAST(snapshot_date AS TIMESTAMP) < window_end) AS rolled_to_severe
    FROM ({_PAYMENT_OUTCOMES}) AS e"""

LIVE_EXPERIMENT_RESULTS = compute_results(
    f"SELECT *, recovery_amount AS effective_recovery FROM ({WINDOW_OUTCOMES})",
    "experiment_id",
)

TIME_TO_PAYMENT_CURVE = f"""
    WITH durations AS (
        SELECT experiment_id, experiment_group, payment_made_flag,
            greatest(0, date_diff('microsecond', assigned_at,
                coalesce(first_paid_at, least(window_end, {_LOG_END}))) // 86400000000) AS duration
        FROM ({_PAYMENT_OUTCOMES})),
    steps AS (
        SELECT experiment_id, experiment_group, CAST(duration AS INTEGER) AS day_no,
            count(*) AS n_paid
        FROM durations WHERE payment_made_flag = 1 GROUP BY ALL)
    SELECT experiment_id, experiment_group, day_no, count(*) AS n_at_risk, n_paid,
        1 - product(1 - n_paid / count(*)) OVER (
            PARTITION BY experiment_id, experiment_group ORDER BY day_no) AS paid_share
    FROM steps JOIN durations USING (experiment_id, experiment_group) WHERE duration >= day_no
    GROUP BY experiment_id, experiment_group, day_no, n_paid"""

_CUMULATIVE_ROWS_BY_LOOK = """
    SELECT * FROM closed
    JOIN (SELECT DISTINCT experiment_id, ended AS look_date FROM closed) USING (experiment_id)
    WHERE ended <= look_date"""
SEQUENTIAL_MONITOR = f"""
    WITH closed AS (
        SELECT *, CAST(window_end AS DATE) AS ended FROM ({_PAYMENT_OUTCOMES}) WHERE window_end <= {_LOG_END})
    SELECT *, count(*) FILTER (log_evidence >= ln(20)) OVER (
        PARTITION BY experiment_id ORDER BY look_date) > 0 AS can_stop
    FROM (
        SELECT experiment_id, look_date, n0 AS n_ctrl, n1 AS n_trt, d AS lift,
            CASE WHEN v > 0 THEN ln(v / (v + 0.0064)) / 2 + 0.0064 * d * d / (2 * v * (v + 0.0064))
            END AS log_evidence
        FROM ({rates(_CUMULATIVE_ROWS_BY_LOOK, "experiment_id, look_date")}))"""


def _difference_and_std_error(value_expr: str, prefix: str) -> str:
    return f"""
        avg({value_expr}) {TREATMENT_FILTER} - avg({value_expr}) {CONTROL_FILTER} AS {prefix}_difference,
        sqrt(var_samp({value_expr}) {CONTROL_FILTER} / count(*) {CONTROL_FILTER}
            + var_samp({value_expr}) {TREATMENT_FILTER} / count(*) {TREATMENT_FILTER}) AS {prefix}_std_error"""


HISTORY_ADJUSTED_RECOVERY = f"""
    WITH amounts AS (
        SELECT experiment_id, experiment_group, recovery_amount AS y,
            (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM payments) AS p
             WHERE p.borrower_id = e.borrower_id AND amount > 0
                AND paid_at >= assigned_at - INTERVAL 60 DAY AND paid_at < assigned_at) AS x
        FROM ({_PAYMENT_OUTCOMES}) AS e),
    slopes AS (
        SELECT experiment_id, if(min(x) < max(x), regr_slope(y, x), 0) AS theta
        FROM amounts GROUP BY experiment_id)
    SELECT experiment_id, theta, {_difference_and_std_error("y", "raw")},
        {_difference_and_std_error("y - theta * x", "adjusted")}
    FROM amounts JOIN slopes USING (experiment_id) GROUP BY experiment_id, theta"""

ROLL_RATE_MATRIX = f"""
    WITH readings AS (
        SELECT borrower_id, CAST(snapshot_date AS TIMESTAMP) AS read_at, max(days_past_due) AS late,
            CASE WHEN late < 16 THEN 'under 16' WHEN late <= 30 THEN '16-30'
                 WHEN late <= 59 THEN '31-59' ELSE '60+' END AS to_band
        FROM arrears_snapshots GROUP BY borrower_id, snapshot_date HAVING late IS NOT NULL),
    moves AS (
        SELECT *, lag(to_band) OVER (PARTITION BY borrower_id ORDER BY read_at) AS from_band
        FROM readings)
    SELECT experiment_id, experiment_group, from_band, to_band, count(*) AS n_moves,
        count(*) / sum(count(*)) OVER (PARTITION BY experiment_id, experiment_group, from_band)
            AS roll_rate
    FROM moves JOIN ({ENROLLMENTS}) USING (borrower_id)
    WHERE from_band IS NOT NULL AND read_at >= assigned_at AND read_at < window_end
    GROUP BY experiment_id, experiment_group, from_band, to_band"""

OUTREACH_FUNNEL = f"""
    WITH contacted AS (
        SELECT *, EXISTS (SELECT 1 {_ENROLLMENT_MESSAGES}) AS messaged,
            EXISTS (SELECT 1 {_ENROLLMENT_MESSAGES} AND delivered) AS reached,
            (SELECT min(opened_at) {_ENROLLMENT_MESSAGES}
                AND delivered AND opened_at >= sent_at AND opened_at < window_end) AS first_open
        FROM ({ENROLLMENTS}) AS e)
    SELECT experiment_id, experiment_group, count(*) AS n_enrolled,
        count(*) FILTER (messaged) AS n_messaged, count(*) FILTER (reached) AS n_reached,
        count(first_open) AS n_opened, count(*) FILTER (paid) AS n_paid_after_open
    FROM (
        SELECT *, EXISTS (
            SELECT 1 FROM payments AS p WHERE p.borrower_id = c.borrower_id AND amount > 0
                AND paid_at >= first_open AND paid_at < window_end) AS paid
        FROM contacted AS c)
    GROUP BY experiment_id, experiment_group"""

REACH_ADJUSTED_LIFT = f"""
    SELECT experiment_id, sum(exposed) {CONTROL_FILTER} / count(*) {CONTROL_FILTER} AS exposed_ctrl,
        sum(exposed) {TREATMENT_FILTER} / count(*) {TREATMENT_FILTER} AS exposed_trt,
        avg(payment_made_flag) {TREATMENT_FILTER} - avg(payment_made_flag) {CONTROL_FILTER} AS assigned_lift,
        assigned_lift / nullif(exposed_trt - exposed_ctrl, 0) AS reached_lift
    FROM (
        SELECT *,
            CAST(EXISTS (SELECT 1 {_ENROLLMENT_MESSAGES} AND delivered AND channel = 'sms') AS INTEGER)
                AS exposed
        FROM ({_PAYMENT_OUTCOMES}) AS e)
    GROUP BY experiment_id"""

LAST_TOUCH_ATTRIBUTION = """
    SELECT payment_id, p.borrower_id, amount, message_id, experiment_id, channel, sent_at
    FROM payments AS p LEFT JOIN (SELECT * FROM outreach_messages WHERE delivered) AS m
        ON m.borrower_id = p.borrower_id AND sent_at BETWEEN paid_at - INTERVAL 168 HOUR AND paid_at
    WHERE amount > 0 AND p.borrower_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY sent_at DESC, message_id DESC) = 1"""

LINKED_BORROWER_CLUSTERS = f"""
    WITH RECURSIVE contacts AS (
        SELECT DISTINCT borrower_id, contact_id FROM outreach_messages
        WHERE borrower_id IS NOT NULL),
    spokes AS (
        SELECT borrower_id, min(borrower_id) OVER (PARTITION BY contact_id) AS hub
        FROM contacts WHERE contact_id IS NOT NULL),
    links(a, b) AS (SELECT borrower_id, hub FROM spokes UNION SELECT hub, borrower_id FROM spokes),
    reached(borrower_id, origin) AS (
        SELECT DISTINCT borrower_id, borrower_id FROM contacts
        UNION SELECT b, origin FROM reached JOIN links ON a = borrower_id WHERE origin < b),
    members AS (SELECT borrower_id, min(origin) AS cluster_id FROM reached GROUP BY borrower_id)
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
        cluster_id IN (
            SELECT cluster_id FROM members JOIN ({ENROLLMENTS}) USING (borrower_id)
            GROUP BY cluster_id, experiment_id HAVING count(DISTINCT experiment_group) = 2
        ) AS mixed_arms
    FROM members"""

PAYMENT_RECONCILIATION = f"""
    SELECT CAST(paid_at AS DATE) AS paid_date,
        CASE WHEN amount IS NULL OR amount <= 0 THEN 'no_amount'
             WHEN borrower_id IS NULL THEN 'no_borrower'
             WHEN borrower_id NOT IN (SELECT borrower_id FROM ({ENROLLMENTS})) THEN 'not_enrolled'
             WHEN k IS NULL THEN 'outside_window'
             WHEN k = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END AS status,
        count(*) AS n_payments, fsum(coalesce(amount, 0)) AS ledger_amount,
        fsum(coalesce(amount * k, 0)) AS credited_amount
    FROM (SELECT DISTINCT * FROM payments)
    LEFT JOIN (SELECT payment_id, count(*) AS k FROM ({COUNTED_PAYMENTS}) GROUP BY payment_id)
        USING (payment_id)
    GROUP BY paid_date, status"""


def _latest_contact(channel: str) -> str:
    return f"""
    SELECT borrower_id, contact_id AS {channel}_contact_id FROM outreach_messages
    WHERE delivered AND contact_id IS NOT NULL AND channel = '{channel}'
    QUALIFY row_number() OVER (PARTITION BY borrower_id ORDER BY sent_at DESC, message_id DESC) = 1
    """


ROLLOUT_LIST = f"""
    SELECT borrower_id,
        (SELECT if(verdict = 'SHIP IT', 'treatment', 'control') FROM ({compute_results(METRICS)}))
            AS outreach,
        email_contact_id, sms_contact_id, pay_day, hold_until
    FROM (SELECT DISTINCT id AS borrower_id FROM loans WHERE {IS_LATE} AND id IS NOT NULL)
    LEFT JOIN ({_latest_contact("email")}) USING (borrower_id)
    LEFT JOIN ({_latest_contact("sms")}) USING (borrower_id)
    LEFT JOIN (
        SELECT borrower_id, CAST(day(paid_at) AS INTEGER) AS pay_day
        FROM (SELECT DISTINCT * FROM payments) WHERE amount > 0 GROUP BY borrower_id, pay_day
        QUALIFY row_number() OVER (
            PARTITION BY borrower_id ORDER BY count(*) DESC, max(paid_at) DESC) = 1
    ) USING (borrower_id)
    LEFT JOIN (SELECT borrower_id, max(window_end) AS hold_until FROM ({ENROLLMENTS}) GROUP BY 1)
        USING (borrower_id)"""
