"""Link listed chemicals to the analytes the laboratory measures for them.

The parent -> analyte map is a many-to-many edge list with self-loops. Each
chemical (an exact ``(name, casrn, dtxsid)`` triple) gets a role: ``Parent``
when it only occurs as an edge source, ``Metabolite`` when it only occurs as
a target, ``Directly measured`` when both. Listed chemicals are then linked,
one hop only, by role:

- a listed Metabolite is measured as itself;
- a listed Directly measured chemical is measured as itself or through the
  edges touching it (an edge between two such chemicals collapses into the
  parent's self-link);
- a listed Parent is measured through every analyte its edges reach.

All tables here are small lookup tables; the joins are plain equi-joins that
Spark broadcasts by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biomonitor.operators.relational import membership_flag

# Parent identifiers retired from the map; edges from them are dropped.
DEPRECATED_PARENT_IDS = ["0-00-0"]

ROLE_PARENT = "Parent"
ROLE_METABOLITE = "Metabolite"
ROLE_DIRECT = "Directly measured"

LINK_KEY = ["casrn", "name", "analyte_name", "analyte_casrn", "analyte_dtxsid"]


def corrected_edges(substance_links: DataFrame) -> DataFrame:
    """Edges without a missing or deprecated parent id; text compared exactly,
    copies kept, all columns unchanged."""
    pc = F.col("parent_casrn")
    return substance_links.where(pc.isNotNull() & ~pc.isin(DEPRECATED_PARENT_IDS))


def classify_roles(edges: DataFrame) -> DataFrame:
    """One row per distinct chemical triple with its role.

    A null part of the triple is a value like any other, so grouping (which
    treats nulls as equal) keys the chemicals.
    """
    parents = edges.select(
        F.col("parent_name").alias("name"), F.col("parent_casrn").alias("casrn"),
        F.col("parent_dtxsid").alias("dtxsid"),
        F.lit(True).alias("as_parent"), F.lit(False).alias("as_analyte"))
    analytes = edges.select(
        F.col("analyte_name").alias("name"), F.col("analyte_casrn").alias("casrn"),
        F.col("analyte_dtxsid").alias("dtxsid"),
        F.lit(False).alias("as_parent"), F.lit(True).alias("as_analyte"))
    ends = parents.unionByName(analytes).groupBy("name", "casrn", "dtxsid").agg(
        F.max("as_parent").alias("p"), F.max("as_analyte").alias("a"))
    role = (F.when(F.col("p") & F.col("a"), F.lit(ROLE_DIRECT))
            .when(F.col("p"), F.lit(ROLE_PARENT))
            .otherwise(F.lit(ROLE_METABOLITE)))
    return ends.select("name", "casrn", "dtxsid", role.alias("role"))


def distinct_watchlist(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("casrn", "dtxsid", "preferred_name").distinct()


def match_watchlist(watchlist: DataFrame, roles: DataFrame) -> DataFrame:
    """Pairs of a distinct watch-list row and a role-bearing chemical with the
    same (non-null) CAS number."""
    w = distinct_watchlist(watchlist).alias("w")
    r = roles.alias("r")
    return w.join(r, F.col("w.casrn") == F.col("r.casrn"), "inner").select(
        F.col("w.casrn").alias("casrn"), F.col("w.dtxsid").alias("dtxsid"),
        F.col("w.preferred_name").alias("preferred_name"),
        F.col("r.name").alias("map_name"), F.col("r.role").alias("role"))


def listed_roles(watchlist: DataFrame, roles: DataFrame) -> DataFrame:
    """Role-bearing chemicals whose CAS number is on the watch list."""
    listed = watchlist.where(F.col("casrn").isNotNull()).select("casrn").distinct()
    return roles.join(listed, "casrn", "left_semi")


def role_casrns(watchlist: DataFrame, roles: DataFrame, role: str) -> DataFrame:
    """Distinct listed CAS numbers that carry ``role``."""
    return (listed_roles(watchlist, roles).where(F.col("role") == role)
            .select("casrn").distinct())


def _list_names(watchlist: DataFrame) -> DataFrame:
    return (watchlist.where(F.col("casrn").isNotNull())
            .select(F.col("casrn").alias("list_casrn"), F.col("preferred_name").alias("name"))
            .distinct())


def link_metabolites(watchlist: DataFrame, roles: DataFrame) -> DataFrame:
    """Each listed Metabolite linked to itself as the measured analyte."""
    chem = (listed_roles(watchlist, roles).where(F.col("role") == ROLE_METABOLITE)
            .select(F.col("casrn").alias("analyte_casrn"), F.col("name").alias("analyte_name"),
                    F.col("dtxsid").alias("analyte_dtxsid")))
    names = _list_names(watchlist)
    return chem.join(names, chem["analyte_casrn"] == names["list_casrn"]).select(
        F.col("analyte_casrn").alias("casrn"), "name", "analyte_name", "analyte_casrn",
        "analyte_dtxsid").distinct()


def audit_direct_edges(edges: DataFrame, watchlist: DataFrame, roles: DataFrame) -> DataFrame:
    """Edges touching a listed Directly measured chemical, flagged per end.

    ``list_name`` is the watch-list name of the parent (one row per matching
    watch-list row); null shows an unlisted parent of a listed analyte.
    """
    direct = role_casrns(watchlist, roles, ROLE_DIRECT)
    flagged = membership_flag(edges, "parent_casrn", direct, "casrn", "parent_in_d")
    flagged = membership_flag(flagged, "analyte_casrn", direct, "casrn", "analyte_in_d")
    touching = flagged.where((F.col("parent_in_d") == 1) | (F.col("analyte_in_d") == 1))
    wl = watchlist.where(F.col("casrn").isNotNull()).select(
        F.col("casrn").alias("wl_casrn"), F.col("preferred_name").alias("list_name"))
    joined = touching.join(wl, touching["parent_casrn"] == wl["wl_casrn"], "left")
    return joined.select(
        "parent_name", "parent_casrn", "parent_dtxsid", "analyte_name", "analyte_casrn",
        "analyte_dtxsid", "parent_in_d", "analyte_in_d", "list_name", "wl_casrn")


def link_direct(audited: DataFrame) -> DataFrame:
    """Links of listed Directly measured chemicals, from the audited edges.

    Only edges with a listed parent count. When both ends are directly
    measured listed chemicals the analyte is the parent itself, otherwise the
    edge's target; the CAS number is always the parent's.
    """
    both = (F.col("parent_in_d") == 1) & (F.col("analyte_in_d") == 1)
    analyte = F.when(both, F.struct(
        F.col("parent_name").alias("n"), F.col("parent_casrn").alias("c"),
        F.col("parent_dtxsid").alias("d"))).otherwise(F.struct(
            F.col("analyte_name").alias("n"), F.col("analyte_casrn").alias("c"),
            F.col("analyte_dtxsid").alias("d")))
    return (audited.where(F.col("wl_casrn").isNotNull())
            .select(F.col("parent_casrn").alias("casrn"), F.col("list_name").alias("name"),
                    analyte.alias("a"))
            .select("casrn", "name", F.col("a.n").alias("analyte_name"),
                    F.col("a.c").alias("analyte_casrn"), F.col("a.d").alias("analyte_dtxsid"))
            .distinct())


def link_parents(edges: DataFrame, watchlist: DataFrame, roles: DataFrame) -> DataFrame:
    """Every analyte one edge away from a listed Parent, named by the watch list."""
    parents = role_casrns(watchlist, roles, ROLE_PARENT)
    reach = edges.join(parents, edges["parent_casrn"] == parents["casrn"], "left_semi")
    names = _list_names(watchlist)
    return reach.join(names, reach["parent_casrn"] == names["list_casrn"]).select(
        F.col("parent_casrn").alias("casrn"), "name", "analyte_name", "analyte_casrn",
        "analyte_dtxsid").distinct()


def resolve_links(watchlist: DataFrame, substance_links: DataFrame) -> DataFrame:
    """The distinct union of the three link branches with listed flags."""
    edges = corrected_edges(substance_links)
    roles = classify_roles(edges)
    audited = audit_direct_edges(edges, watchlist, roles)
    links = (link_metabolites(watchlist, roles)
             .unionByName(link_direct(audited))
             .unionByName(link_parents(edges, watchlist, roles))
             .distinct())
    links = membership_flag(links, "casrn", watchlist, "casrn", "parent_is_listed")
    links = membership_flag(links, "analyte_casrn", watchlist, "casrn", "analyte_is_listed")
    return links.select(*LINK_KEY, "parent_is_listed", "analyte_is_listed")


def role_counts(watchlist: DataFrame, roles: DataFrame, links: DataFrame) -> DataFrame:
    """Listed chemicals per role, plus distinct chemicals and analytes linked."""
    per_role = listed_roles(watchlist, roles).groupBy("role").agg(
        F.count_distinct("casrn").alias("chemicals"),
        F.lit(None).cast("long").alias("analytes"))
    total = links.agg(
        F.lit("All links").alias("role"),
        F.count_distinct("casrn").alias("chemicals"),
        F.count_distinct("analyte_casrn").alias("analytes"))
    return per_role.unionByName(total)


def unmeasured_watchlist(watchlist: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct watch-list rows whose CAS number is null or has no role."""
    measured = roles.where(F.col("casrn").isNotNull()).select("casrn").distinct()
    wl = distinct_watchlist(watchlist)
    return wl.join(measured, wl["casrn"] == measured["casrn"], "left_anti")


def analyte_fanout(links: DataFrame) -> DataFrame:
    """Analytes linked to two or more distinct listed CAS numbers."""
    per = (links.select("analyte_casrn", "casrn").distinct()
           .groupBy("analyte_casrn").agg(
               F.count("casrn").alias("chemicals"),
               F.array_join(F.array_sort(F.collect_list("casrn")), ";").alias("casrn_list")))
    return per.where(F.col("chemicals") >= 2)


def valid_casrn(casrn: Column) -> Column:
    """Whether a CAS number has its form and the right check digit: the last
    digit of the other digits' sum, weighted 1, 2, ... from the right."""
    digits = F.lpad(F.regexp_replace(casrn, "-", ""), 10, "0")
    total = sum((F.substring(digits, 10 - i, 1).try_cast("int") * i for i in range(1, 10)), F.lit(0))
    return casrn.rlike(r"^[0-9]{2,7}-[0-9]{2}-[0-9]\z") & F.coalesce(
        total % 10 == F.substring(digits, 10, 1).try_cast("int"), F.lit(False))


def identifier_conflicts(watchlist: DataFrame, substance_links: DataFrame,
                         lab_codebook: DataFrame) -> DataFrame:
    """One row per ``problem`` and ``id`` with the CAS numbers concerned:
    ``name`` (compared without outer spaces, in lower case) or ``dtxsid`` with
    two or more, ``invalid`` for a malformed number."""
    chemicals = None
    for table, name, dtxsid, casrn in (
            (watchlist, "preferred_name", "dtxsid", "casrn"),
            (substance_links, "parent_name", "parent_dtxsid", "parent_casrn"),
            (substance_links, "analyte_name", "analyte_dtxsid", "analyte_casrn"),
            (lab_codebook, "chemical_name", "dtxsid", "casrn")):
        part = table.select(F.lower(F.trim(name)).alias("name"), F.col(dtxsid).alias("dtxsid"),
                            F.col(casrn).alias("casrn"))
        chemicals = part if chemicals is None else chemicals.unionByName(part)
    problems = chemicals.where("casrn IS NOT NULL").select("casrn", F.inline(F.array(
        F.struct(F.lit("name").alias("problem"), F.col("name").alias("id")),
        F.struct(F.lit("dtxsid").alias("problem"), F.col("dtxsid").alias("id")),
        F.struct(F.lit("invalid").alias("problem"), F.when(~valid_casrn(F.col("casrn")), F.col("casrn")).alias("id")))))
    found = problems.where("id IS NOT NULL").groupBy("problem", "id").agg(
        F.array_sort(F.collect_set("casrn")).alias("numbers"))
    return found.where((F.col("problem") == "invalid") | (F.size("numbers") > 1)).select(
        "problem", "id", F.array_join("numbers", ";").alias("casrn_list"))
