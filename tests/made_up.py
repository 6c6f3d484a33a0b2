"""Small synthetic input tables with deliberately dirty data.

Values are sampled from small pools, so ties, boundary values, nulls, duplicates and hot keys
are common.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from armslength.sources.tables import LOAN_COLUMNS, SCHEMAS

# Two days before daylight saving time starts in New York.
START_TIME = datetime(2025, 3, 7)

_IDS = [
    *[None] * 4,
    "",
    " 7",
    "07",
    "é",
    "😀",
    "～",
    *["1000"] * 30,
    *map(str, range(90)),
]
_LABELS = [
    None,
    "",
    " Control ",
    "TREATMENT",
    "ctrl",
    "control\t",
    " control",
    "treatment_b",
]
_LABELS += ["Treatment_C", *["control", "treatment"] * 12]
_MONTH_STRINGS = [
    None,
    "",
    "dec-2018",
    "Dec-18",
    "Dec-1899",
    "Dec-2018\n",
    "Foo-2018",
    "Jan-1900",
]
_MONTH_STRINGS += [
    "Dec-9999",
    *["Sep-2015", "Dec-2018", "Jan-2018", "Nov-2019", "Dec-2019"] * 3,
]
_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "inf",
    "1e999",
    "2,500",
    "18f",
    "1_0",
    "１２",
    "5\t",
]
_NUMERIC_STRINGS += [".", "1e", " 12.5 ", "+5", "-1", "5.", ".5", "1E-2", "-0", "1%3"]


def event(borrower_id="a", **overrides):
    """Return a valid raw experiment row with optional field overrides."""
    row = {
        "borrower_id": borrower_id,
        "loan_balance": 5000.0,
        "loan_status": "Late (16-30 days)",
        "int_rate": 12.0,
        "debt_to_income": 20.0,
        "credit_score": 700.0,
        "annual_income": 50000.0,
        "prior_delinquency": 0.0,
        "recovery_amount": 10.0,
        "state": "QA",
        "cohort_date": "Jan-2018",
        "experiment_group": "control",
        "payment_made_flag": 1,
        "rolled_to_severe": 0,
    }
    return row | overrides


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_dataframe(spark, name, rows):
    """Create a DataFrame with the schema of input table ``name``."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir``; any missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed, scale=1.0):
    """Generate rows for every input table that satisfy only the table's guaranteed constraints."""
    rng = random.Random(seed)
    pick = rng.choice

    def generate_rows(count, make_row):
        rows = [make_row(i) for i in range(max(1, int(count * scale)))]
        rows += rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_timestamp():
        offset = pick(
            [timedelta(0)] * 3 + [timedelta(microseconds=-1), timedelta(minutes=150)]
        )
        return (
            START_TIME
            + timedelta(days=pick([-61, -60, -59, *range(14), *range(14)]))
            + offset
        )

    def make_event(_):
        return {
            "borrower_id": pick(_IDS),
            "loan_balance": pick(
                [None, 0.0, *[9999.99, 10000.0, 20000.0, 20000.5, 25000.0] * 3]
            ),
            "loan_status": pick([None, "", 'Late, "very"\nlate', "Late (16-30 days)"]),
            "int_rate": pick([None, 0.1, 0.1]),
            "debt_to_income": pick([None, -1.0, 10.0, 35.0, 35.01, 999.0]),
            "credit_score": pick(
                [None, *[619.0, 620.0, 669.0, 670.0, 749.0, 750.0] * 3]
            ),
            "annual_income": pick([None, 0.0, 50000.0, 1e9]),
            "prior_delinquency": pick([None, 0.0, 0.0, 2.0, 3.0]),
            "recovery_amount": pick(
                [None, 0.0, -0.0, -12.5, 0.25, 100.0, rng.randrange(9000) / 4]
            ),
            "state": pick([None, "", "QA", "qa", "All"]),
            "cohort_date": pick(_MONTH_STRINGS),
            "experiment_group": pick(_LABELS),
            "payment_made_flag": pick([None, 0, 0, 1, 1, 1]),
            "rolled_to_severe": pick([None, 0, 0, 1]),
        }

    def make_archived_event(i):
        experiment_id = pick([1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 99])
        row = make_event(i)
        is_treatment = "treatment" in (row["experiment_group"] or "").lower()
        overrides = {
            3: {"experiment_group": "treatment"},
            4: {"payment_made_flag": 0},
            5: {"payment_made_flag": None if is_treatment else 1},
            6: {"payment_made_flag": int(is_treatment), "rolled_to_severe": 0},
            7: {"payment_made_flag": int(not is_treatment)},
            8: {"experiment_group": "ctrl"},
        }
        return {"experiment_id": experiment_id} | row | overrides.get(experiment_id, {})

    def make_loan(_):
        valid_values = {
            "fico_range_low": ["619", "670", "749", "750"],
            "loan_amnt": ["9e3", "20001", "25000"],
        }
        return {
            name: pick(_NUMERIC_STRINGS + valid_values.get(name, []) * 20)
            for name in LOAN_COLUMNS
        } | {
            "id": pick(_IDS),
            "loan_status": pick(
                [
                    None,
                    "Current",
                    "Charged Off",
                    "late (16-30 days)",
                    " Late (16-30 days)",
                ]
                + ["Late (16-30 days)", "Late (31-120 days)"] * 3
            ),
            "addr_state": pick([None, "QA", 'Q,"A"', "Q\\", '\\"', "#", '"']),
        }

    def make_update(i):
        change = {"batch_no": pick([-1, 1, 2, 5]), "changed_at": make_timestamp()}
        return (
            {"update_id": i, "withdrawn": rng.random() < 0.2} | change | make_event(i)
        )

    def make_assignment(_):
        keys = {"experiment_id": pick([1, 1, 2, 3, 99]), "borrower_id": pick(_IDS)}
        return keys | {
            "experiment_group": pick(_LABELS),
            "assigned_at": make_timestamp(),
        }

    def make_message(i):
        return {
            "message_id": i,
            "experiment_id": pick([None, 1, 1, 2, 3]),
            "borrower_id": pick(_IDS),
            "contact_id": pick([None] * 3 + [rng.randrange(400)]),
            "channel": pick(["sms", "sms", "email", "SMS"]),
            "sent_at": make_timestamp(),
            "delivered": pick([None, False, True, True, True]),
            "opened_at": pick([None, make_timestamp(), make_timestamp()]),
        }

    def make_payment(i):
        paid_at = make_timestamp()
        delay = pick(
            [timedelta(0), timedelta(hours=24), timedelta(hours=24, microseconds=1)]
        )
        amount = pick([None, 0.0, -5.0, 0.25, 100.0, rng.randrange(9000) / 4])
        timestamps = {"paid_at": paid_at, "posted_at": paid_at + delay}
        return {
            "payment_id": i,
            "borrower_id": pick(_IDS),
            "amount": amount,
        } | timestamps

    def make_snapshot(_):
        days = pick([None, -1, 0, 15, 16, 30, 31, 59, 60, 90])
        return {
            "borrower_id": pick(_IDS),
            "snapshot_date": make_timestamp().date(),
            "days_past_due": days,
        }

    return {
        "loans": generate_rows(200, make_loan),
        "loan_file_lines": _generate_loan_file_lines(
            rng, generate_rows(200, make_loan)
        ),
        "raw_experiment_events": generate_rows(250, make_event),
        "raw_event_updates": generate_rows(150, make_update),
        "archived_events": generate_rows(900, make_archived_event),
        "experiments": [
            {
                "experiment_id": i,
                "strategy": pick([None, "fee waiver", "plan offer"]),
                "start_date": date(2025, 3, 1),
                "window_days": [365, 7, 3, 1][i % 4],
                "control_share": pick([0.2, 0.5]),
            }
            for i in range(1, 10)
        ],
        "assignments": generate_rows(300, make_assignment),
        "outreach_messages": generate_rows(900, make_message),
        "payments": generate_rows(700, make_payment),
        "arrears_snapshots": generate_rows(700, make_snapshot),
    }


def _generate_loan_file_lines(rng, loans):
    headers = {
        "plain.csv.gz": LOAN_COLUMNS,
        "a b+c%20=d/é.csv.gz": ("note", *reversed(LOAN_COLUMNS), "extra"),
        "001": sorted(LOAN_COLUMNS),
        "_lacking.csv.gz": LOAN_COLUMNS[:-1],
        "misspelled.csv.gz": ("ID", *LOAN_COLUMNS[1:]),
    }
    rows = []
    for file_name, header in headers.items():
        records = [[loan.get(name, "x, y") for name in header] for loan in loans]
        records = rng.sample(records, len(records) // 3) + [header]
        records += [records[0][:4], [*records[0], "surplus"], ["Sum lent: 5"]]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(
            [header, *records]
        )
        lines = [*buffer.getvalue().split("\n"), "   ", "\t", ",,"]
        rows += [
            {"file_name": file_name, "line_no": i + 1, "line_text": t}
            for i, t in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows
