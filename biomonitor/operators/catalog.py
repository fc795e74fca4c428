"""Find the survey data file, result variable, flag and weight for each analyte.

The laboratory codebook has one row per analyte x data file x cycle for both
media. Urine analytes are reached through the resolved links; blood chemicals
are matched straight to the watch list. For each, the latest usable cycle is
kept (all tied rows), and the flag and weight column names are derived. The
result, a small ``requests`` table of (file, variable, weight) triples, drives
which readings the statistics job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomonitor.functions import cycles, naming

CODEBOOK_COLUMNS = ["media", "dtxsid", "chemical_name", "casrn", "variable_name",
                    "data_file_name", "cycle_label", "units"]


def codebook_rows(lab_codebook: DataFrame) -> DataFrame:
    """Distinct codebook rows over the columns results use (curator initials,
    descriptions and age limits never reach a result)."""
    return lab_codebook.select(*CODEBOOK_COLUMNS).distinct()


# Curated fixes to the laboratory codebook, kept as rule tables so a curator
# edits rows rather than code. A row the blood codebook lacks: ethylene oxide
# (measured in red blood cells) in the 2017-2018 ETHOX_J file. Its columns are
# media, dtxsid, chemical_name, casrn, analyte_description, variable_name,
# data_file_name, file_description, cycle_label, units.
CODEBOOK_ADDITIONS = [
    ("Blood", "DTXSID0020600", "Ethylene oxide", "75-21-8", "Ethylene oxide", "LBXEOA",
     "ETHOX_J", "Ethylene Oxide", "2017-2018", "pmol/g_Hb"),
]
# CAS numbers corrected by chemical name, as (media, chemical_name, casrn).
CASRN_FIXES = [
    ("Urine", "Enterolactone", "78473-71-9"),
    ("Urine", "Triasulfuron", "82097-50-5"),
]
# Data file names entered with the wrong case, as (media, wrong, right).
FILE_NAME_FIXES = [
    ("Urine", "l26PP_B", "L26PP_B"),
]

ADDITION_COLUMNS = ["media", "dtxsid", "chemical_name", "casrn", "analyte_description",
                    "variable_name", "data_file_name", "file_description", "cycle_label",
                    "units"]


def correction_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The curated rule tables as DataFrames: (additions, CAS fixes, file fixes)."""
    additions = spark.createDataFrame(
        CODEBOOK_ADDITIONS, ", ".join(f"{c} string" for c in ADDITION_COLUMNS))
    casrn = spark.createDataFrame(CASRN_FIXES, "media string, chemical_name string, casrn string")
    files = spark.createDataFrame(FILE_NAME_FIXES, "media string, wrong string, right string")
    return additions, casrn, files


def correct_codebook(lab_codebook: DataFrame, additions: DataFrame, casrn_fixes: DataFrame,
                     file_fixes: DataFrame) -> DataFrame:
    """The codebook with curated fixes applied, over ``CODEBOOK_COLUMNS``.

    A CAS fix replaces the CAS number of every row of its medium and chemical
    name; a file fix renames a data file of its medium; additions are appended
    as they are (copies of rows already present collapse with them). The rule
    tables are joined as ordinary tables, so the codebook is never collected
    and the planner broadcasts the rules only when their size allows.
    """
    cb = lab_codebook.select(*CODEBOOK_COLUMNS)
    fx = casrn_fixes.select("media", "chemical_name", F.col("casrn").alias("__casrn")).distinct()
    ff = file_fixes.select("media", F.col("wrong").alias("data_file_name"),
                           F.col("right").alias("__file")).distinct()
    fixed = (cb.join(fx, ["media", "chemical_name"], "left")
             .join(ff, ["media", "data_file_name"], "left")
             .withColumns({"casrn": F.coalesce("__casrn", "casrn"),
                           "data_file_name": F.coalesce("__file", "data_file_name")}))
    added = additions.select(*CODEBOOK_COLUMNS)
    return fixed.select(*CODEBOOK_COLUMNS).unionByName(added).distinct()


def with_start_year(df: DataFrame, label: str = "cycle_label", out: str = "start_year") -> DataFrame:
    return df.withColumn(out, cycles.start_year(label))


def cycle_ordinal(lab_codebook: DataFrame) -> DataFrame:
    """Start year, usability and four-digit label of every (medium, label)."""
    d = lab_codebook.select("media", "cycle_label").distinct()
    y = cycles.start_year("cycle_label")
    return d.select("media", "cycle_label", y.alias("start_year"),
                    cycles.usable("media", y).alias("usable"),
                    cycles.label4(y).alias("label4"))


def latest_per_group(df: DataFrame, group: list[str], media: str | None = "media",
                     media_value: str | None = None, label: str = "cycle_label") -> DataFrame:
    """Keep every row in the latest usable cycle of its group, ties included.

    Unknown labels and cycles past the medium's last usable year rank below
    every usable cycle (and tie with each other). ``rank() == 1`` keeps all
    rows sharing the best year, unlike ``row_number``, so chemicals that share
    an analyte all keep it.
    """
    m = F.lit(media_value) if media_value is not None else F.col(media)
    key = cycles.rank_year(m, cycles.start_year(label))
    w = Window.partitionBy(*group).orderBy(F.desc_nulls_last("__rank_year"))
    return (df.withColumn("__rank_year", key)
            .withColumn("__rank", F.rank().over(w))
            .where(F.col("__rank") == 1)
            .drop("__rank", "__rank_year"))


def latest_cycle_rows(lab_codebook: DataFrame) -> DataFrame:
    """Codebook rows in the latest cycle of their (medium, chemical name)."""
    return latest_per_group(codebook_rows(lab_codebook), ["media", "chemical_name"])


def flag_column_name(lab_codebook: DataFrame) -> DataFrame:
    """The below-limit flag column of every coded variable."""
    d = (lab_codebook.where(F.col("variable_name").isNotNull())
         .select("data_file_name", "variable_name", "media").distinct())
    return d.withColumn("flag_variable",
                        naming.flag_variable("media", "data_file_name", "variable_name"))


def weight_pairs(weight_map: DataFrame) -> DataFrame:
    """Distinct (data file, weight column) pairs of the urine weight map."""
    return weight_map.select(
        naming.data_file_from_transport_name("file").alias("data_file_name"),
        F.col("wt_variable")).distinct()


def weight_map_split(weight_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): files with one weight name, and files with
    conflicting names together with all their names."""
    pairs = weight_pairs(weight_map)
    per_file = pairs.groupBy("data_file_name").agg(
        F.count("wt_variable").alias("names"),
        F.min("wt_variable").alias("wt_variable"),
        F.array_sort(F.collect_set("wt_variable")).alias("wt_variables"))
    accepted = per_file.where(F.col("names") == 1).select("data_file_name", "wt_variable")
    rejected = per_file.where(F.col("names") > 1).select(
        "data_file_name", F.explode("wt_variables").alias("wt_variable"))
    return accepted, rejected


def weight_column_name(lab_codebook: DataFrame, weight_map: DataFrame) -> DataFrame:
    """The sample weight column of every codebook data file."""
    files = (lab_codebook.where(F.col("data_file_name").isNotNull())
             .select("media", "data_file_name").distinct())
    urine = files.where(F.col("media") == "Urine").join(
        weight_pairs(weight_map), "data_file_name", "left").select(
        "media", "data_file_name", F.col("wt_variable").alias("weight_variable"))
    blood = files.where(F.col("media") == "Blood").select(
        "media", "data_file_name",
        naming.blood_weight_variable("data_file_name").alias("weight_variable"))
    return urine.unionByName(blood)


def coded_urine_rows(lab_codebook: DataFrame) -> DataFrame:
    return codebook_rows(lab_codebook).where(
        (F.col("media") == "Urine") & F.col("variable_name").isNotNull())


def attach_codebook(links: DataFrame, lab_codebook: DataFrame, weight_map: DataFrame) -> DataFrame:
    """Each link paired with the coded urine codebook rows of its analyte,
    plus the weight name of the data file (null when the map has none)."""
    cb = coded_urine_rows(lab_codebook).select(
        F.col("casrn").alias("cb_casrn"), "variable_name", "data_file_name",
        "cycle_label", "units")
    paired = links.join(cb, links["analyte_casrn"] == cb["cb_casrn"], "inner")
    wp = weight_pairs(weight_map).withColumnRenamed("wt_variable", "weight_variable")
    with_weight = paired.join(wp, "data_file_name", "left")
    return with_weight.select(
        "casrn", "name", "analyte_name", "analyte_casrn", "analyte_dtxsid",
        "parent_is_listed", "analyte_is_listed", "variable_name", "data_file_name",
        "cycle_label", "units", "weight_variable")


def latest_urine_variables(attached: DataFrame) -> DataFrame:
    """Attached rows in the latest usable urine cycle of their analyte name,
    with the cycle rewritten as ``YYYY-YYYY``."""
    latest = latest_per_group(attached, ["analyte_name"], media=None, media_value="Urine")
    return latest.select(
        "casrn", "name", "analyte_name", "analyte_casrn", "parent_is_listed",
        "analyte_is_listed", "variable_name", "data_file_name",
        cycles.label4(cycles.start_year("cycle_label")).alias("cycle"),
        "units", "weight_variable").distinct()


def urine_requests(attached: DataFrame) -> DataFrame:
    """Distinct (analyte, file, variable, flag, weight) of each analyte's
    latest urine cycle."""
    latest = latest_per_group(attached, ["analyte_name"], media=None, media_value="Urine")
    return latest.select(
        "analyte_name", "analyte_casrn", "data_file_name", "variable_name",
        naming.flag_variable(F.lit("Urine"), "data_file_name", "variable_name").alias("flag_variable"),
        "weight_variable", "cycle_label", "units").distinct()


def blood_requests(lab_codebook: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Blood codebook rows of listed chemicals (matched on CAS number and
    DTXSID), in the latest usable cycle of each codebook chemical name."""
    blood = codebook_rows(lab_codebook).where(F.col("media") == "Blood").alias("b")
    wl = watchlist.select("casrn", "dtxsid", "preferred_name").distinct().alias("w")
    matched = blood.join(
        wl, (F.col("b.casrn") == F.col("w.casrn")) & (F.col("b.dtxsid") == F.col("w.dtxsid")),
        "inner").select("b.*", F.col("w.preferred_name").alias("name"))
    latest = latest_per_group(matched, ["chemical_name"], media=None, media_value="Blood")
    return latest.select(
        "casrn", "dtxsid", "name", "chemical_name", "data_file_name", "variable_name",
        naming.flag_variable(F.lit("Blood"), "data_file_name", "variable_name").alias("flag_variable"),
        naming.blood_weight_variable("data_file_name").alias("weight_variable"),
        "cycle_label", "units").distinct()


def load_manifest(urine_req: DataFrame, blood_req: DataFrame) -> DataFrame:
    """Distinct files (with start year) the requests read, and how many
    variables each contributes."""
    both = (urine_req.select(F.lit("Urine").alias("media"), "data_file_name",
                             "cycle_label", "variable_name")
            .unionByName(blood_req.select(F.lit("Blood").alias("media"), "data_file_name",
                                          "cycle_label", "variable_name")))
    return (both.withColumn("start_year", cycles.start_year("cycle_label"))
            .groupBy("media", "data_file_name", "start_year")
            .agg(F.count_distinct("variable_name").alias("variables")))


def uncoded_links(links: DataFrame, lab_codebook: DataFrame) -> DataFrame:
    """Links whose analyte has no coded urine variable, with the reason."""
    urine = codebook_rows(lab_codebook).where(F.col("media") == "Urine")
    seen = urine.select(F.col("casrn").alias("k")).distinct().withColumn("seen", F.lit(True))
    coded = (urine.where(F.col("variable_name").isNotNull())
             .select(F.col("casrn").alias("k")).distinct())
    missing = links.join(coded, links["analyte_casrn"] == coded["k"], "left_anti")
    return (missing.join(seen, missing["analyte_casrn"] == seen["k"], "left")
            .select("casrn", "name", "analyte_name", "analyte_casrn",
                    F.when(F.col("seen"), F.lit("no variable")).otherwise(F.lit("absent"))
                    .alias("reason"))
            .distinct())


def units_conflicts(lab_codebook: DataFrame) -> DataFrame:
    """Variables reported in two or more distinct units."""
    per = (lab_codebook.where(F.col("variable_name").isNotNull())
           .select("variable_name", "units").distinct()
           .groupBy("variable_name").agg(
               F.count("units").alias("n"),
               F.array_join(F.array_sort(F.collect_list("units")), ";").alias("units_list")))
    return per.where(F.col("n") >= 2).select("variable_name", "units_list")
