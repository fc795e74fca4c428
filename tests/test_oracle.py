"""Every query with a DuckDB statement returns the same rows as the statement."""

import os

import pytest

import oracle
from biomonitor.plans import catalog, linking, population, quality, report, sql, statistics

JOBS = {}
for module in (catalog, linking, population, quality, report, statistics):
    for name in sql.names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_statement_has_a_job():
    assert sorted(JOBS) == sql.names()


ODD = ["resolve_links", "attach_codebook", "latest_urine_variables", "blood_requests",
       "batch_statistics", "exposure_report", "reading_copies_audit", "invalid_flags_quarantine",
       "weighted_quantile", "detection_frequency_by_cycle", "subgroup_statistics",
       "identifier_conflicts", "participant_exposure_burden", "co_exposure_pairs",
       "creatinine_adjusted_statistics", "quantile_confidence_intervals"]
