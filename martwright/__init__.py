"""Martwright: load raw files into a clean data mart on Spark, keep it consistent and report on it.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and table storage, ``plans`` the batch jobs for each dataset, and ``streaming`` their
incremental counterparts.
"""

__version__ = "0.1.0"
