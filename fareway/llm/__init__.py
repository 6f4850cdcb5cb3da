"""Training-data jobs over text, page and vector tables.

Every operator takes a DataFrame and the names of the columns it reads; other
columns may have any name and do not reach the result unless a docstring says
so.  Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
