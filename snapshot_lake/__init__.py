"""A PySpark data lake of daily stock-index compositions: ingest, refine, audit and report."""

__version__ = "0.1.0"
