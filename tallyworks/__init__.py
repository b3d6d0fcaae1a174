"""PySpark jobs for feature tables, classifiers, rankings and data cleaning."""

__version__ = "0.1.0"
