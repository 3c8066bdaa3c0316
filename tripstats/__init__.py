"""Spark jobs for profiling, cleaning and statistical inference on trip logs.

``plans`` and ``streaming`` contain ready-to-run jobs that take a SparkSession and an input directory. They are built
from the generic ``DataFrame -> DataFrame`` transformations in ``operators`` and column expressions in ``functions``.
"""

__version__ = "0.2.0"
