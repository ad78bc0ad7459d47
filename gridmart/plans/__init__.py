"""Runnable jobs over a data folder, the warehouse build and the catalog of jobs by name."""
