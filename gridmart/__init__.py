"""gridmart: PySpark operators and jobs for regional electricity data.

Cleaning and imputation of readings, daily roll-ups, a time × geography × temperature star
schema, analytical reports, OLAP cubes, versioned (live / consolidated / definitive) data
with incremental and streaming refreshes, and data-quality checks.
"""

__version__ = "0.1.0"
