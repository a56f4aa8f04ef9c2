"""Required columns of a target schema, applied before a write.

File tables accept nulls in columns declared NOT NULL, so the check runs on
the rows: violating rows go to a quarantine that names their null required
columns, or, in strict mode, the job fails before writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import required_columns


def violations(df: DataFrame, target: T.StructType) -> F.Column:
    """Array of the required columns that are null in a row (empty if none)."""
    names = required_columns(target)
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in names]),
                    lambda x: x.isNotNull())


def split_required(df: DataFrame, target: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(rows that satisfy the target's required flags, quarantined rows).

    The quarantine carries the row plus ``null_required``, the names of its
    null required columns.
    """
    names = required_columns(target)
    ok = F.lit(True)
    for c in names:
        ok = ok & F.col(c).isNotNull()
    good = df.filter(ok)
    bad = df.filter(~ok).withColumn("null_required", violations(df, target))
    return good, bad


def enforce_required(df: DataFrame, target: T.StructType, strict: bool = False) -> DataFrame:
    """Rows that satisfy the required flags; strict mode raises on the first violation."""
    if strict:
        bad = F.exists(violations(df, target), lambda x: x.isNotNull())
        msg = F.concat(F.lit("required column is null: "), F.array_join(violations(df, target), ","))
        return df.filter(F.when(bad, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))
    good, _ = split_required(df, target)
    return good
