"""wardflow: hospital-stay analytics on Spark.

Loads and checks clinical tables, builds cohorts, summarises time-stamped
events, computes severity and comorbidity scores, labels readmissions and
prolonged stays, turns discharge notes into features, and trains, compares
and explains classifiers, all as DataFrame and MLlib jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions this package hands to executors (pandas UDFs, grouped
# maps) carry their own code, so workers run them without the package
# installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
