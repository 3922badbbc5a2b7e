"""tablelab: everyday data-science jobs on large tables, written for Spark.

The package turns everyday data-science work -- loading and cleaning tables,
relational questions, profiling, hypothesis tests, feature preparation,
model training and evaluation, clustering, recommendation, forecasting and
extraction from stored web pages -- into DataFrame jobs that Catalyst can
plan and a cluster can run.

Layout:

* ``sources``    -- table readers with declared schemas, writers, loaders.
* ``functions``  -- column expressions and small scalar helpers.
* ``operators``  -- reusable DataFrame -> DataFrame building blocks.
* ``plans``      -- the named jobs, one module per subject area.
* ``streaming``  -- incremental (Structured Streaming) versions of jobs.
"""

__all__ = ["session"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed.

    UDFs and ``mapInArrow`` functions defined here then run on executors whose
    Python path does not include the package.
    """
    try:
        import sys

        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
