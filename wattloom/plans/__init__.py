"""Batch jobs, organized by domain.

A job takes a SparkSession and the input directory, and returns its result as a DataFrame. Jobs that write output also
take ``out_dir`` and keep their tables and state in their own subdirectory of it. Each job is defined alongside the
DataFrame transform that implements its logic. Each domain's ``sql`` module provides independent reference queries in
DuckDB SQL for the tests to compare against.
"""
