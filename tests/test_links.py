"""Link resolution on a small graph with every role."""

from biomonitor.operators import links

EDGE_SCHEMA = ("parent_name string, parent_casrn string, parent_dtxsid string, analyte_name string, "
               "analyte_casrn string, analyte_dtxsid string, added_by string")


def _edges(spark, pairs):
    return spark.createDataFrame(
        [(p, p, f"D{p}", a, a, f"D{a}", None) for p, a in pairs], EDGE_SCHEMA)


def test_small_graph(spark):
    edges = _edges(spark, [("p1", "m1"), ("p1", "m2"), ("p2", "m1"), ("p2", "d2"), ("d1", "d1"),
                           ("d1", "m3"), ("d1", "d2"), ("d2", "d2"), ("u1", "d2"), ("u2", "m4")])
    watchlist = spark.createDataFrame(
        [(c, f"D{c}", c.upper()) for c in ["p1", "p2", "d1", "d2", "m4", "x9"]],
        "casrn string, dtxsid string, preferred_name string")
    roles = {r.casrn: r.role for r in links.classify_roles(edges).collect()}
    assert roles["p1"] == roles["p2"] == "Parent"
    assert roles["d1"] == roles["d2"] == "Directly measured"
    assert roles["m4"] == "Metabolite"
    assert "x9" not in roles
    resolved = links.resolve_links(watchlist, edges)
    got = sorted((r.casrn, r.analyte_casrn) for r in resolved.collect())
    assert got == sorted([("p1", "m1"), ("p1", "m2"), ("p2", "m1"), ("p2", "d2"), ("d1", "d1"),
                          ("d1", "m3"), ("d2", "d2"), ("m4", "m4")])
    assert all(r.parent_is_listed == 1 for r in resolved.collect())
    listed = {r.analyte_casrn: r.analyte_is_listed for r in resolved.collect()}
    assert listed["d2"] == 1 and listed["m1"] == 0
    audit = links.audit_direct_edges(edges, watchlist, links.classify_roles(edges))
    unlisted = [(r.parent_casrn, r.analyte_casrn) for r in audit.collect() if r.list_name is None]
    assert unlisted == [("u1", "d2")]


def test_deprecated_and_missing_parent_ids(spark):
    df = spark.createDataFrame(
        [("a", "0-00-0", "x", "b", "1", "y", None), ("a", None, "x", "b", "1", "y", None),
         ("a", "5", "x", "b", "1", "y", None), ("a", "5", "x", "b", "1", "y", None)], EDGE_SCHEMA)
    assert links.corrected_edges(df).count() == 2


def test_null_triple_parts_are_distinct_chemicals(spark):
    df = spark.createDataFrame(
        [("a", "1", None, "b", "2", "Db", None), ("a", "1", "Da", "c", "3", None, None)], EDGE_SCHEMA)
    roles = links.classify_roles(df).collect()
    assert len([r for r in roles if r.casrn == "1"]) == 2
