"""Test arm assignment, sampling, outcome simulation and defect injection."""

import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import count, floor, lit, row_number, when

from armslength.analysis import preparation
from armslength.functions.randomness import uniform
from armslength.operators import assignment
from armslength.operators.assignment import assign_arms, find_balanced_draw
from armslength.operators.sampling import ROW_ID, add_row_id, sample_rows
from armslength.plans import inputs
from armslength.plans import preparation as queries
from armslength.sources.tables import EVENT_COLUMNS
from tests.comparing import assert_same_rows, to_records
from tests.made_up import event, make_dataframe


@pytest.fixture(scope="module")
def cohort(spark, sample_dir):
    return queries.late_cohort(spark, sample_dir)


def collect_row_counts(df):
    return Counter(df.collect())


def test_row_ids_are_unique_and_independent_of_partitioning(
    spark, awkward_dir, at_any_size
):
    df = queries.late_cohort(spark, awkward_dir)
    with_ids_df = add_row_id(df)
    assert with_ids_df.select(ROW_ID).distinct().count() == df.count()
    assert collect_row_counts(with_ids_df.drop(ROW_ID)) == collect_row_counts(df)
    assert collect_row_counts(add_row_id(df.repartition(7))) == collect_row_counts(
        with_ids_df
    )


@pytest.mark.parametrize("share", [0.0, 0.2, 0.5, 1.0])
def test_assignment_matches_window_ranking_per_stratum(spark, at_any_size, share):
    df = spark.range(3000).selectExpr("id", "nullif(floor(log2(id + 1)), 3) AS stratum")
    window = Window.partitionBy("stratum")
    size = count("*").over(window)
    rank = row_number().over(window.orderBy(uniform(7, "arm", "id")))
    arm = when(rank <= floor(size * share), "control").otherwise("treatment")
    assert_same_rows(
        assign_arms(df, ["id"], ["stratum"], seed=7, control_share=share),
        df.withColumns({"stratum_size": size, "experiment_group": arm}),
    )


def test_incremental_assignment_preserves_overall_control_share(spark):
    df = spark.range(93).withColumn("old", lit(7))
    assigned_df = assign_arms(df, ["id"], [], control_share=0.29, assigned_before="old")
    assert assigned_df.where("experiment_group = 'control'").count() == 29 - 2


def test_remainder_row_is_assigned_to_treatment_even_with_duplicates(
    spark, at_any_size
):
    df = spark.createDataFrame(
        [(bucket,) for bucket in "abbccccc"], "fico_bucket STRING"
    )
    counts = collect_row_counts(
        preparation.split_cohort(df).select("fico_bucket", "experiment_group")
    )
    assert [(counts[b, "control"], counts[b, "treatment"]) for b in "abc"] == [
        (0, 1),
        (1, 1),
        (2, 3),
    ]


def test_split_depends_on_seed_but_not_partitioning_or_covariates(cohort):
    split = preparation.split_cohort(cohort)
    assert collect_row_counts(
        preparation.split_cohort(cohort.repartition(5))
    ) == collect_row_counts(split)
    assert collect_row_counts(
        preparation.split_cohort(cohort, seed=43)
    ) != collect_row_counts(split)
    for predicate in ("id < '4'", "addr_state = 'QA'", "loan_amnt > 15000"):
        counts = collect_row_counts(split.where(predicate).select("experiment_group"))
        assert abs(counts["treatment",] - counts.total() / 2) < 2 * math.sqrt(
            counts.total()
        )


def is_balanced(pdf, columns):
    arms = pdf.groupby("experiment_group")[list(columns)]
    tolerance = 0.5 * (arms.var() / arms.count()).sum() ** 0.5
    return bool((arms.mean().diff().iloc[1].abs() <= tolerance).all())


def test_first_balanced_draw_matches_sequential_seed_search(spark, monkeypatch):
    monkeypatch.setattr(assignment, "DRAWS_PER_PASS", 3)
    df = spark.range(200).selectExpr(
        "id", "id % 3 s", "sin(id) x", "nullif(id % 7, 0) y"
    )
    draw = find_balanced_draw(df, ["id"], ["s"], ["x", "y", "id"], first_seed=5)
    splits = [
        assign_arms(df, ["id"], ["s"], seed).toPandas()
        for seed in range(5, draw.seed + 1)
    ]
    balanced_flags = [is_balanced(split, ["x", "y", "id"]) for split in splits]
    assert draw.balanced
    assert balanced_flags == [False] * (draw.draws - 1) + [True]


def test_falls_back_to_last_draw_when_none_is_balanced(spark):
    df = spark.range(20).selectExpr("id", "0 AS s", "if(id = 0, 1e6, 0) AS outlier")
    assert find_balanced_draw(df, ["id"], ["s"], ["outlier"], 42, max_draws=25) == (
        66,
        25,
        False,
    )


def test_constant_and_mostly_null_covariates_count_as_balanced(spark):
    df = spark.range(21).selectExpr(
        "id", "0 s", "0.1D same", "if(id < 3, id, NULL) rare"
    )
    assert find_balanced_draw(df, ["id"], ["s"], ["same", "rare"], 42) == (42, 1, True)


def test_rerandomized_cohort_is_balanced_and_split_exactly(spark, sample_dir):
    pdf = queries.rerandomized_assign(spark, sample_dir).toPandas()
    assert pdf.balanced.all() and is_balanced(pdf, preparation.BALANCED_FIELDS)
    for _, stratum in pdf.groupby("fico_bucket"):
        assert (stratum.experiment_group == "control").sum() == len(stratum) // 2


def test_bernoulli_flags_are_independent_and_match_probabilities(spark, sample_dir):
    draws = queries.bernoulli_flag(spark, sample_dir).toPandas()
    for prob, group in draws.groupby("probability"):
        indicators = [
            group.first_draw,
            group.second_draw,
            group.first_draw * group.second_draw,
        ]
        expected = pytest.approx([prob, prob, prob**2], abs=2 / math.sqrt(len(group)))
        assert [flags.mean() for flags in indicators] == expected


def test_sampling_is_exact_deterministic_and_without_replacement(
    spark, awkward_dir, at_any_size
):
    raw_df = inputs.raw(spark, awkward_dir)
    sizes = {1: 40, 2: 40, 3: 10**6}
    sampled_df = sample_rows(raw_df, sizes)
    first, second, full_sample = (
        collect_row_counts(sampled_df.where(f"seed = {s}").drop("seed")) for s in sizes
    )
    assert first.total() == second.total() == 40 and first != second
    assert first <= collect_row_counts(raw_df) and full_sample == collect_row_counts(
        raw_df
    )
    assert collect_row_counts(
        sample_rows(raw_df.repartition(3), sizes)
    ) == collect_row_counts(sampled_df)


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(90_000).selectExpr("if(id < 45000, NULL, id) AS id")
    duplicate_count = sample_rows(df, {1: 1000}).where("id IS NULL").count()
    assert duplicate_count == pytest.approx(500, abs=60)


def test_inject_defects_produces_expected_counts(spark, at_any_size):
    clean_df = make_dataframe(
        spark, "raw_experiment_events", [event(str(i)) for i in range(500)]
    )
    corrupted_df = preparation.inject_defects(clean_df, ["borrower_id"])
    rows = to_records(corrupted_df)
    assert Counter(Counter(row["borrower_id"] for row in rows).values()) == {
        1: 460,
        2: 40,
    }
    null_counts = Counter(
        sum(row[name] is None for name in preparation.NULL_INJECTION_FIELDS)
        for row in rows
    )
    assert null_counts == {0: 532, 3: 8}
    labels = [
        row["experiment_group"] for row in rows if row["experiment_group"] != "control"
    ]
    assert sorted(labels) == sorted(preparation.MALFORMED_LABELS)
    modified_columns = ["experiment_group", *preparation.NULL_INJECTION_FIELDS]
    assert_same_rows(
        corrupted_df.drop(*modified_columns).distinct(),
        clean_df.drop(*modified_columns),
    )
    assert_same_rows(
        preparation.inject_defects(clean_df.repartition(3), ["borrower_id"]),
        corrupted_df,
    )


def test_inject_defects_affects_all_rows_of_small_table(spark):
    clean_df = make_dataframe(spark, "raw_experiment_events", [event("a"), event("b")])
    rows = to_records(preparation.inject_defects(clean_df, ["borrower_id"]))
    assert {row["experiment_group"] for row in rows} == set(
        preparation.MALFORMED_LABELS[:4]
    )
    assert [row["credit_score"] for row in rows] == [None] * 4


def test_simulated_outcome_rates_match_scorecards(cohort):
    simulated_df = preparation.with_scores(
        preparation.simulate_outcomes(preparation.split_cohort(cohort))
    )
    for _, arm in simulated_df.drop(ROW_ID).toPandas().groupby("experiment_group"):
        expected = [arm.payment_score.mean(), arm.severe_score.mean()]
        observed = [arm.payment_made_flag.mean(), arm.rolled_to_severe.mean()]
        assert observed == pytest.approx(expected, abs=2 / math.sqrt(len(arm)))


def test_prepare_events_preserves_cohort_rows_and_is_deterministic(spark, awkward_dir):
    df = queries.late_cohort(spark, awkward_dir)
    prepared_df = preparation.prepare_events(df)
    renamed_df = df.withColumnsRenamed(preparation.EVENT_COLUMN_MAPPING)
    unchanged_df = renamed_df.drop("fico_bucket", *preparation.NULL_INJECTION_FIELDS)
    assert prepared_df.columns == list(EVENT_COLUMNS)
    assert prepared_df.count() == df.count() + 40
    assert collect_row_counts(unchanged_df) <= collect_row_counts(
        prepared_df.select(*unchanged_df.columns)
    )
    assert_same_rows(preparation.prepare_events(df.repartition(6)), prepared_df)
