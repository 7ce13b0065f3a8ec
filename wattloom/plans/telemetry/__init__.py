"""Sensor telemetry jobs: time series, data quality checks, lightweight monitors, and leak detection.

The data can be heavily skewed by tag, so no job processes all of a tag's samples in one task. Windows are partitioned
by tag and hour, and logic that spans hours runs on one or two summary rows per hour.
"""
