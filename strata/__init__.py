"""strata: credit layers, pulse-signal models and message-stream metrics on Spark.

The package is organised by role:

* ``sources``   - declared schemas, table and topic readers/writers, file layout
* ``functions`` - ``Column -> Column`` cleaners, signal kernels, JSON codecs
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (fills, ranks,
  dictionaries, metrics, quantiles, folds, shapelets, linear and boosted models)
* ``plans``     - end-to-end batch jobs, each a function of ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs over message topics
"""

__version__ = "0.1.0"
