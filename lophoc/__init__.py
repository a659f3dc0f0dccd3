"""lophoc: education-records analytics on Spark.

Turns the tables of a tutoring school (accounts, classes, groups,
memberships, tuition billing, exams, grades and teaching documents) into
reports for a whole institution at once, and applies bulk changes to those
tables as DataFrame jobs that return new tables plus rejected requests.

Layout:
    sources    typed scans and writers of the school tables, file intake, JSON export
    functions  column expressions (bands, schedules, money and date labels, ids)
    operators  read-only reports: memberships, billing, rosters, grades, documents
    changes    bulk change jobs: each takes a table of requests and returns new tables
    plans      multi-step jobs: billing round, gradebook round, validated load, cascades
    streaming  the payment feed applied as a Structured Streaming query
"""

from lophoc.sources.tables import Tables, load_tables, write_tables

__all__ = ["Tables", "load_tables", "write_tables"]
