"""Population biomonitoring analytics on Spark.

The library links a watch list of chemicals to the laboratory analytes that
measure them, picks the latest survey cycle for each, computes survey-weighted
quantiles and detection frequencies that respect detection limits, and joins
urine and blood results with hazard attributes into one exposure report.

Layout:

- ``sources``: typed readers for the input tables, CSV export, spreadsheet
  workbooks and survey transport (XPT) files.
- ``functions``: column expressions (cycle years, naming rules, number text).
- ``operators``: DataFrame-to-DataFrame steps (link resolution, codebook
  lookups, reading cleanup, weighted statistics, report assembly).
- ``plans``: one job per published result, each taking ``(spark, data_dir)``.
- ``streaming``: incremental statistics over arriving readings.
"""

__version__ = "0.1.0"
