"""Broadcast models to executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from gleanery.session import register_pickle_by_value


class _PickleByValueWrapper:
    """Pickles a model together with its class definitions and unpickles as the model itself."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        register_pickle_by_value()
        return pickle.loads, (cloudpickle.dumps(self._model),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(model))
