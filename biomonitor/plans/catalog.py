"""Jobs over the laboratory codebook and weight map: cycles, latest files,
flag and weight column names, and the requests that drive the statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biomonitor.operators import catalog, links
from biomonitor.session import run_folder
from biomonitor.sources.tables import Tables

CHECKPOINT_COLUMNS = [
    "casrn", "name", "analyte_name", "analyte_casrn", "parent_is_listed",
    "analyte_is_listed", "variable_name", "data_file_name", "cycle", "units",
    "weight_variable"]


def attached_links(t: Tables) -> DataFrame:
    """Resolved links with their coded urine variables and weight names."""
    resolved = links.resolve_links(t.watchlist, t.substance_links)
    return catalog.attach_codebook(resolved, t.lab_codebook, t.weight_map)


def cycle_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start year, usability and four-digit label of each codebook cycle."""
    return catalog.cycle_ordinal(Tables(spark, data_dir).lab_codebook)


def codebook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both codebooks as one typed table with the cycle start year."""
    cb = catalog.codebook_rows(Tables(spark, data_dir).lab_codebook)
    return catalog.with_start_year(cb).select(
        "media", "casrn", "dtxsid", "chemical_name", "variable_name", "data_file_name",
        "cycle_label", "start_year", "units")


def curated_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codebook with the curated fixes applied: CAS numbers corrected by
    chemical name, mis-cased file names renamed, and rows the codebook lacks
    appended; distinct rows with the cycle start year."""
    additions, casrn_fixes, file_fixes = catalog.correction_tables(spark)
    cb = catalog.correct_codebook(Tables(spark, data_dir).lab_codebook, additions,
                                  casrn_fixes, file_fixes)
    return catalog.with_start_year(cb).select(
        "media", "casrn", "dtxsid", "chemical_name", "variable_name", "data_file_name",
        "cycle_label", "start_year", "units")


def latest_cycle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codebook rows in the latest usable cycle of each (medium, chemical)."""
    return catalog.latest_cycle_rows(Tables(spark, data_dir).lab_codebook).select(
        *catalog.CODEBOOK_COLUMNS)


def flag_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Below-limit flag column of every coded variable."""
    return catalog.flag_column_name(Tables(spark, data_dir).lab_codebook)


def weight_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample weight column of every codebook data file."""
    t = Tables(spark, data_dir)
    return catalog.weight_column_name(t.lab_codebook, t.weight_map)


def weight_map_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weight map; files with conflicting weight names are written to a
    rejected table (with all their names) and left out."""
    accepted, rejected = catalog.weight_map_split(Tables(spark, data_dir).weight_map)
    folder = run_folder(spark, "weight_map_ingest")
    rejected.write.mode("errorifexists").parquet(f"{folder}/rejected")
    return accepted


def attach_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with their urine variables, files, cycles, units and weights."""
    return attached_links(Tables(spark, data_dir)).select(
        "casrn", "name", "analyte_name", "analyte_casrn", "analyte_is_listed",
        "variable_name", "data_file_name", "cycle_label", "units", "weight_variable")


def urine_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest urine variables of every linked analyte with flag and weight."""
    return catalog.urine_requests(attached_links(Tables(spark, data_dir)))


def blood_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest blood variables of listed chemicals with flag and weight."""
    t = Tables(spark, data_dir)
    return catalog.blood_requests(t.lab_codebook, t.watchlist)


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey data files (and cycles) the requests read."""
    t = Tables(spark, data_dir)
    return catalog.load_manifest(catalog.urine_requests(attached_links(t)),
                                 catalog.blood_requests(t.lab_codebook, t.watchlist))


def uncoded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose analyte has no coded urine variable."""
    t = Tables(spark, data_dir)
    return catalog.uncoded_links(links.resolve_links(t.watchlist, t.substance_links),
                                 t.lab_codebook)


def units_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables reported in more than one unit."""
    return catalog.units_conflicts(Tables(spark, data_dir).lab_codebook)


def write_latest_urine_variables(spark: SparkSession, data_dir: str, path: str) -> None:
    """Resolve links, keep each analyte's latest urine variables, and save
    them as the checkpoint table the statistics job restarts from."""
    latest = catalog.latest_urine_variables(attached_links(Tables(spark, data_dir)))
    latest.select(*CHECKPOINT_COLUMNS).write.mode("errorifexists").parquet(path)


def read_latest_urine_variables(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CHECKPOINT_COLUMNS)


def latest_urine_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest urine variables per analyte, written as a checkpoint table and
    read back (so the statistics step starts from the saved table)."""
    path = f"{run_folder(spark, 'latest_urine_variables')}/latest"
    write_latest_urine_variables(spark, data_dir, path)
    return read_latest_urine_variables(spark, path)
