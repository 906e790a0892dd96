"""tablescope: profile tables and train baseline models on them with Spark.

The library is a set of functions from DataFrame to DataFrame.  Profiling
functions (``tablescope.operators``) report column statistics, missing
values, type advice, correlations, outliers, distribution shapes,
multicollinearity and a graded data-quality score.  Training functions
(``tablescope.operators.features``, ``models``, ``evaluation`` and
``tablescope.plans.training``) prepare features, fit MLlib models, evaluate,
save and score them.  ``tablescope.sources`` parses raw uploaded CSV text and
``tablescope.streaming`` keeps profiles current while batches arrive.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let Python workers run this library's functions without installing it:
    functions defined here are pickled by value, not by module reference."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
