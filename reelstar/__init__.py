"""reelstar: a Spark library for a film and television catalogue warehouse.

Raw feeds are loaded into a Parquet star schema (``plans.warehouse``), published
atomically after audits (``plans.refresh``), and queried by parameterised reports
(``plans.reports``). Named jobs over a feeds folder live in ``reelstar.jobs``.
"""

__version__ = "0.1.0"
