"""Ship worker-side code with the tasks that use it.

Functions that run inside Python workers (Arrow batch scoring, histogram
building) live in a few modules. Registering those modules with Spark's
cloudpickle makes their code travel by value with each task, so executors
need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
