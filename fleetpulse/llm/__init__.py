"""Jobs that prepare text corpora for training language models.

Spark sends this package's functions to the executors with each job, so the
package has to be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
