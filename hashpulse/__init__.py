"""hashpulse: hashtag trend analytics on Spark.

Posts are filtered, deduplicated and turned into hourly mention counts per
hashtag; those counts feed an all-history tier, a seven-day tier and a
one-day cache; from any of them the engine reports each hashtag's series,
percent change and direction, for every keyword at once.

The few steps that run Python on executors (archive unpacking, footer
inspection, exports, streaming state) are shipped with their tasks: the
package's functions are pickled by value, so executors need no installed
copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
