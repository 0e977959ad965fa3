"""Preparation of language-model training data: near-duplicate removal,
language and toxicity models, secret and URL screening, source mixing,
tokenization and nearest-neighbour search, each as one Spark operator."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so only
# the driver needs the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
