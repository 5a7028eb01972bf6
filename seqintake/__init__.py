"""Spark-native intake of pathogen sequencing samples.

The package validates many sample sheets at once against declarative rules and
lookup tables, turns alignment files into reads, keeps only reads that match a
target genome, replaces local identifiers with pseudonyms, publishes
checksummed submissions and reconciles returned results with the original
samples. Every operator takes and returns DataFrames and works on any number
of sheets at once.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python tasks need no install of it."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
