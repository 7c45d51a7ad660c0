"""Operators that prepare text corpora for language-model training, each as a Spark job over whole tables."""

import os
import sys
from pathlib import Path

from pyspark import cloudpickle

# Workers look for packages in PYTHONPATH, not in the driver's sys.path.  Where that does not name this
# package's folder, functions that run in tasks travel with their code.
if str(Path(__file__).resolve().parents[2]) not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
