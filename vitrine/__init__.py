"""vitrine: Spark jobs that clean raw retail data into typed tables, check them and report on them."""

__version__ = "0.1.0"
