"""grantloom: research-grant exports to a validated knowledge graph, on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``sources``   read and write the landed exports and interchange files
* ``functions`` column expressions (null tokens, text cleaning, identifiers)
* ``operators`` joins, annotation, node and edge building, graph queries, search
* ``plans``     end-to-end jobs over a folder of tables, one per named query
* ``streaming`` incremental versions of the link and annotation jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so that executors run the
    Python parts of a job (file decoding, stand-in writers) without having
    the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
