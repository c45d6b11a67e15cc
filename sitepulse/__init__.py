"""Site-security reporting on Spark.

Turns daily site security reports (contracted and own staff, security devices,
visitors, report workflow status, highlights forms) and logged events
(incidents, intelligence inputs, vigilance cases) into daily and monthly
dashboard tables and site scorecards.  Every report is a lazy DataFrame plan;
dashboard tables are Parquet folders partitioned by year and month that are
kept current with keyed, re-runnable merges.

Layout:

* ``sitepulse.config``     -- date ranges, run instants and category lists
* ``sitepulse.schemas``    -- declared schemas of sources and dashboard tables
* ``sitepulse.sources``    -- readers for the source tables (Parquet, JDBC)
* ``sitepulse.functions``  -- column expressions (text cleaning, calendar, maths)
* ``sitepulse.operators``  -- filters, organisation joins, aggregates, merges
* ``sitepulse.plans``      -- the reports, scorecards, refresh and batch jobs
* ``sitepulse.streaming``  -- incremental refresh as files of new rows land
"""

__version__ = "0.1.0"
