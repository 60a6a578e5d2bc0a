"""minery: data-mining jobs on Spark DataFrames.

Text k-NN sentiment, imbalanced classification, correlation k-means, rating
prediction and association rules, written as Spark SQL and ``pyspark.ml`` jobs
that take and return DataFrames.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside task closures, so that
    executors run them without the package being installed on their hosts."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
