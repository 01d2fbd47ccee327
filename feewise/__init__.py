"""feewise: school enrolment, fee and attendance analytics on Spark.

Raw exports (roster and fee sheets, saved portal pages, attendance grids,
gateway exports and fee workbooks) go in; a typed star schema and the
dashboard's report tables come out.  Every job is a DataFrame plan, so the
same code runs on a laptop and on a cluster.

Layout:
    functions   Column -> Column helpers (cleaning, parsing, codes, terms)
    sources     table readers, HTML page extraction, writers
    operators   reusable DataFrame -> DataFrame steps (dedupe, ids, grids,
                checks, graph components)
    plans       the jobs themselves, one module per subject area
    streaming   incremental versions of the attendance, receipts and
                gateway jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
