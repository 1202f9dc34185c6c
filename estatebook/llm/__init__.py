"""Training-text preparation: language, quality, near-copies, tokens, packing and chat data.

Python functions of this package travel to the executors together with the
code that they call, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
