"""caseflow: operational public-health record pipelines as Spark DataFrame jobs.

Subpackages:

- ``sources``   readers for the operational tables, lookup sheets, landed files and pages
- ``functions`` column expressions (recodes, text cleaning, dates, formatting)
- ``operators`` reusable DataFrame -> DataFrame steps (lookups, numbering, pivots,
  completeness, validation)
- ``plans``     the end-to-end jobs built from them (demographic report, school case
  report, SMS load, field QC, data dictionary, account intake, training, outreach)
- ``streaming`` Structured Streaming forms of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
