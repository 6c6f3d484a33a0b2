"""DuckDB SQL for the query in ``models`` that requires no model training."""

from armslength.plans.inputs_sql import STAGED, add_scores

SCORECARD_EVALUATION = f"WITH scored AS ({add_scores(STAGED)})" + " UNION ALL ".join(
    f"""
    SELECT '{scorecard}' AS scorecard, count(*) AS n, avg(score) AS mean_score, avg(y) AS observed_rate,
        avg(pow(score - y, 2)) AS brier,
        (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
    FROM (
        SELECT {scorecard}_score AS score, {label_col} AS y,
            (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS mid_rank
        FROM scored WHERE {label_col} IS NOT NULL)"""
    for scorecard, label_col in (
        ("payment", "payment_made_flag"),
        ("severe", "rolled_to_severe"),
    )
)
