"""Operators that turn raw documents into training data for language models.

``sharding``, ``language_id``, ``decontamination``, ``language_model``, ``repeats``, ``packing``,
``quality``, ``toxicity``, ``jaccard``, ``urls``, ``site_templates``, ``vector_codes`` and ``manifest``
each implement one operator, and ``queries`` applies them to stored tables. Nothing else in starlex imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
