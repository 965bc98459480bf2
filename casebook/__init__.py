"""casebook: business-analytics jobs written as Spark DataFrame plans.

Each analysis is a lazy function that reads raw operational tables (or
DataFrames derived from them) and returns a DataFrame. Nothing is collected
to the driver; Catalyst plans the joins, aggregations and windows.

Layout:

* ``sources``   - declared schemas, readers, idempotent table writers.
* ``functions`` - column expressions (exact rounding, text cleaning, calendars).
* ``operators`` - reusable DataFrame operators (ties-kept top-n, shares,
  as-of joins, interval attribution, ledgers, basket combinations).
* ``plans``     - the analyses, one module per business area.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

from casebook.session import build_session

__all__ = ["build_session"]
