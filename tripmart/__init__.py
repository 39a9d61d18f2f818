"""Travel-expense marts on Spark.

Yearly CSV exports of federal business-travel spending go through three layers:

* raw: every source column as text, normalised column names, file lineage;
* clean: dates, amounts, flags and times typed, repeated rows removed;
* gold: one trip fact (trips plus a summary of their legs) and the metric
  tables that dashboards and audits read.

Every step is a DataFrame transformation built from Spark's own functions, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the
shuffles.  Writes run in the job modules (:mod:`tripmart.plans`,
:mod:`tripmart.streaming`); the only other actions are small measurements
taken before a plan is chosen (the row count behind a size-checked broadcast,
the longest interval of a range join).
"""

from tripmart.schema import LEGS, PAYMENTS, TABLES, TICKETS, TRIPS, TableSpec

__version__ = "0.1.0"
__all__ = ["LEGS", "PAYMENTS", "TABLES", "TICKETS", "TRIPS", "TableSpec", "__version__"]
