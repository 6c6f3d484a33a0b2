"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Loan columns used by the experiments, named as in the source files.
LOAN_COLUMNS = (
    "id",
    "loan_amnt",
    "loan_status",
    "int_rate",
    "dti",
    "fico_range_low",
    "annual_inc",
    "delinq_2yrs",
    "recoveries",
    "addr_state",
    "issue_d",
)

# A borrower's attributes, assigned arm and final outcome in an experiment.
EVENT_TYPES = {
    "borrower_id": TEXT,
    "loan_balance": DOUBLE,
    "loan_status": TEXT,
    "int_rate": DOUBLE,
    "debt_to_income": DOUBLE,
    "credit_score": DOUBLE,
    "annual_income": DOUBLE,
    "prior_delinquency": DOUBLE,
    "recovery_amount": DOUBLE,
    "state": TEXT,
    "cohort_date": TEXT,
    "experiment_group": TEXT,
    "payment_made_flag": INT,
    "rolled_to_severe": INT,
}
EVENT_COLUMNS = tuple(EVENT_TYPES)

SCHEMAS = {
    "loans": build_schema(**dict.fromkeys(LOAN_COLUMNS, TEXT)),
    "loan_file_lines": build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "raw_experiment_events": build_schema(**EVENT_TYPES),
    "raw_event_updates": build_schema(
        update_id=LONG, batch_no=INT, changed_at=TIME, withdrawn=BOOLEAN, **EVENT_TYPES
    ),
    "archived_events": build_schema(experiment_id=LONG, **EVENT_TYPES),
    "experiments": build_schema(
        experiment_id=LONG,
        experiment_name=TEXT,
        strategy=TEXT,
        start_date=DATE,
        window_days=INT,
        control_share=DOUBLE,
    ),
    "assignments": build_schema(
        experiment_id=LONG, borrower_id=TEXT, experiment_group=TEXT, assigned_at=TIME
    ),
    "outreach_messages": build_schema(
        message_id=LONG,
        experiment_id=LONG,
        borrower_id=TEXT,
        contact_id=LONG,
        channel=TEXT,
        sent_at=TIME,
        delivered=BOOLEAN,
        opened_at=TIME,
    ),
    "payments": build_schema(
        payment_id=LONG, borrower_id=TEXT, paid_at=TIME, posted_at=TIME, amount=DOUBLE
    ),
    "arrears_snapshots": build_schema(
        borrower_id=TEXT, snapshot_date=DATE, days_past_due=INT
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them to its types."""
    return df.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        ]
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    nulls_df = spark.range(1).selectExpr(
        *[f"NULL AS `{name}`" for name in schema.names]
    )
    return conform_to_schema(nulls_df, schema).filter("false")


def read_folders(
    spark: SparkSession, schema: StructType, *paths: str | None
) -> DataFrame:
    """Read Parquet directories, skipping None entries. Return an empty DataFrame if none remain."""
    input_paths = [path for path in paths if path is not None]
    return (
        spark.read.schema(schema).parquet(*input_paths)
        if input_paths
        else empty_table(spark, schema)
    )
