"""Spark jobs for health insurers' quarterly accounting filings.

``functions`` holds column expressions, ``operators`` and ``models`` hold DataFrame
transformations, ``sources`` handles I/O, and ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.1.0"
