"""Spark jobs for an electricity and gas data platform.

``functions`` contains column expressions, ``operators`` generic DataFrame transforms, ``sources`` readers, writers
and stored datasets, ``plans`` the batch jobs and ``streaming`` the incremental jobs.
"""

__version__ = "0.1.0"
