"""Jobs over the watch list and the parent -> analyte map.

Each job takes a session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biomonitor.operators import links, report
from biomonitor.sources.tables import Tables


def _roles(t: Tables) -> tuple[DataFrame, DataFrame]:
    edges = links.corrected_edges(t.substance_links)
    return edges, links.classify_roles(edges)


def watchlist_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watch list with its declared schema, copies removed, text exact."""
    return links.distinct_watchlist(Tables(spark, data_dir).watchlist)


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parent -> analyte map without edges from a missing or retired
    parent id; all columns and copies kept."""
    return links.corrected_edges(Tables(spark, data_dir).substance_links)


def classify_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every chemical of the corrected map with its role."""
    return _roles(Tables(spark, data_dir))[1]


def match_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed chemicals that carry a role, matched on CAS number."""
    t = Tables(spark, data_dir)
    return links.match_watchlist(t.watchlist, _roles(t)[1])


def link_metabolites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed Metabolites linked to themselves."""
    t = Tables(spark, data_dir)
    return links.link_metabolites(t.watchlist, _roles(t)[1])


def audit_direct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges touching a listed Directly measured chemical, flagged per end."""
    t = Tables(spark, data_dir)
    edges, roles = _roles(t)
    return links.audit_direct_edges(edges, t.watchlist, roles).select(
        "parent_name", "parent_casrn", "analyte_name", "analyte_casrn", "analyte_dtxsid",
        "parent_in_d", "analyte_in_d", "list_name")


def link_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of listed Directly measured chemicals."""
    t = Tables(spark, data_dir)
    edges, roles = _roles(t)
    return links.link_direct(links.audit_direct_edges(edges, t.watchlist, roles))


def link_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed Parents expanded to every analyte one edge away."""
    t = Tables(spark, data_dir)
    edges, roles = _roles(t)
    return links.link_parents(edges, t.watchlist, roles)


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated link table of listed chemicals and analytes."""
    t = Tables(spark, data_dir)
    return links.resolve_links(t.watchlist, t.substance_links)


def role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed chemicals per role, and distinct chemicals and analytes linked."""
    t = Tables(spark, data_dir)
    roles = _roles(t)[1]
    return links.role_counts(t.watchlist, roles,
                             links.resolve_links(t.watchlist, t.substance_links))


def unmeasured_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch-list chemicals the map never measures."""
    t = Tables(spark, data_dir)
    return links.unmeasured_watchlist(t.watchlist, _roles(t)[1])


def analyte_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytes serving more than one listed chemical."""
    t = Tables(spark, data_dir)
    return links.analyte_fanout(links.resolve_links(t.watchlist, t.substance_links))


def hazard_profiles_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard attributes, typed, NaN intake as null, copies removed."""
    return report.hazard_attributes(Tables(spark, data_dir).hazard_profiles)


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and substance ids with several CAS numbers, and CAS numbers that
    are malformed, over the watch list, the link map and the codebook."""
    t = Tables(spark, data_dir)
    return links.identifier_conflicts(t.watchlist, t.substance_links, t.lab_codebook)
