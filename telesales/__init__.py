"""Sales and workforce reporting for a telemarketing company, on Spark.

The package turns four raw inputs -- per-employee call counts, per-employee
personal and sales details, the log of sales made by phone and the phone
system's log of every call attempt -- into department, product, country and
employee reports.

Layout:

* ``sources``    -- typed loading of the inputs, CSV reading and single-file
  CSV writing, validated ingest with a quarantine.
* ``functions``  -- column expressions (amount parsing, money formatting,
  percentages, postcode extraction, UTC calendar parts).
* ``operators``  -- reusable DataFrame operators (list filters, equi-joins,
  grouped sums, per-group ranking, top-k, de-duplication, sessions,
  connected components, sketches).
* ``plans``      -- the reports and analyses built from those operators.
* ``streaming``  -- Structured Streaming versions of the continuous jobs.
* ``jobs``       -- one function per query, taking ``(spark, data_dir)``.

Every function is lazy and returns a DataFrame unless it is documented as a
writer; nothing changes the caller's session settings.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
