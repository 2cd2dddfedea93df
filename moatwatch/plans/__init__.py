"""Spark jobs, grouped by domain.

In each domain package, modules take and return DataFrames, and ``queries`` runs them on a data
directory through functions of ``(spark, data_dir)``. Queries that write output use a new directory
in the shared workspace.
"""
