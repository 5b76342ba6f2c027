"""hiremill: load, check, back up and report on hiring tables with Spark.

The library moves a small relational model -- two dimensions (``departments``,
``jobs``), a fact table of hires (``hired_employees``) and a reject log
(``error_logs``) -- through five kinds of jobs:

* imports of headerless historic CSV files (``plans.imports``),
* validated ingest of JSON insert batches, in bulk or as a stream
  (``plans.ingest``, ``streaming.ingest_stream``),
* Avro backups and restores (``plans.backup``),
* star-schema reports such as hires per quarter and departments hiring above
  the mean (``plans.reports``),
* data-quality audits of the stored tables and the reject log
  (``plans.audits``).

``python -m hiremill list`` shows every job; ``python -m hiremill run <job>
--tables <folder>`` runs one.

Every job is a DataFrame plan; only counts and verdict rows reach the driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
