"""Book recommendation analytics on Spark: from raw shelf exports to evaluated top-k lists."""

__version__ = "0.1.0"
