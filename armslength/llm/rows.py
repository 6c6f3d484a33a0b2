"""Pack input columns into a struct to avoid name collisions with an operator's internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ROW_COLUMN = "row"


def pack_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack each row into a ``ROW_COLUMN`` struct, alongside ``extra_cols`` derived from it."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return df.select(F.struct("*").alias(ROW_COLUMN), *aliased_cols)


def unpack_rows(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpack the row struct and add ``extra_cols``, which replace columns of the same name."""
    names = packed.schema[ROW_COLUMN].dataType.names
    row_cols = [
        col(n.lower()) if n.lower() in extra_cols else col(ROW_COLUMN)[n].alias(n)
        for n in names
    ]
    existing_names = {name.lower() for name in names}
    return packed.select(
        *row_cols, *[name for name in extra_cols if name not in existing_names]
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns."""
    packed = pack_rows(df, fields=struct).select(ROW_COLUMN, "fields.*")
    return unpack_rows(packed, *packed.columns[1:])
