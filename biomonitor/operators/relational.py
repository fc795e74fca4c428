"""Small relational helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def membership_flag(df: DataFrame, key: str, members: DataFrame, member_key: str,
                    flag: str) -> DataFrame:
    """Add an int ``flag`` that is 1 when ``df[key]`` is one of
    ``members[member_key]`` and 0 otherwise (never null, row count unchanged).

    Done as a left join to the distinct member keys carrying a marker, so
    nothing is collected to the driver.
    """
    marker = f"__{flag}_marker"
    keys = (members.where(F.col(member_key).isNotNull())
            .select(F.col(member_key).alias(f"__{flag}_key")).distinct()
            .withColumn(marker, F.lit(1)))
    joined = df.join(keys, df[key] == keys[f"__{flag}_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col(marker), F.lit(0))).drop(
        marker, f"__{flag}_key")


def nan_to_null(col: str) -> Column:
    """A double column with NaN read as null."""
    return F.nanvl(F.col(col), F.lit(None).cast("double"))
