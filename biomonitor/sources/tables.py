"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema, so types never depend on
inference and Parquet scans prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Listed chemicals.
    "watchlist": _schema(("casrn", S), ("dtxsid", S), ("preferred_name", S)),
    # Parent -> measured analyte edges.
    "substance_links": _schema(
        ("parent_name", S), ("parent_casrn", S), ("parent_dtxsid", S),
        ("analyte_name", S), ("analyte_casrn", S), ("analyte_dtxsid", S),
        ("added_by", S)),
    # One row per analyte x data file x cycle, urine and blood.
    "lab_codebook": _schema(
        ("media", S), ("dtxsid", S), ("chemical_name", S), ("casrn", S),
        ("analyte_description", S), ("variable_name", S), ("data_file_name", S),
        ("file_description", S), ("cycle_label", S), ("units", S),
        ("added_by", S), ("max_age", I)),
    # Sample weight column of each urine data file.
    "weight_map": _schema(("file", S), ("wt_variable", S)),
    # Hazard and intake attributes of listed chemicals.
    "hazard_profiles": _schema(
        ("casrn", S), ("mammary_tumor_evidence", S), ("edc", S),
        ("genotoxicity", S), ("u95_intake_mg_kg_d", D)),
    # Survey demographics, one row per participant.
    "participants": _schema(
        ("seqn", L), ("cycle_label", S), ("gender", I), ("age_years", I),
        ("exam_weight", D)),
    # Laboratory results in long form, one row per delivery.
    "lab_readings": _schema(
        ("seqn", L), ("data_file_name", S), ("cycle_label", S),
        ("variable_name", S), ("value", D), ("comment_code", I),
        ("loaded_at", TS), ("source_path", S)),
    # Sample weight per participant and data file.
    "lab_weights": _schema(
        ("seqn", L), ("data_file_name", S), ("weight_variable", S), ("weight", D)),
    # The urine metals data file, delivered wide.
    "metal_panel": _schema(
        ("seqn", L), ("data_file_name", S), ("WTSA2YR", D),
        ("URXQCD", D), ("URDQCDLC", I), ("URXQPB", D), ("URDQPBLC", I),
        ("URXQHG", D), ("URDQHGLC", I), ("URXQAS", D), ("URDQASLC", I),
        ("URXQTL", D), ("URDQTLLC", I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).lab_readings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
