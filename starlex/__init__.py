"""Train star-rating and sentiment classifiers on review text with Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and model training,
``sources`` readers and persisted tables, ``plans`` end-to-end queries and batch jobs, and ``streaming``
the streaming jobs. ``cli`` is the command-line interface.
"""

__version__ = "0.1.0"
