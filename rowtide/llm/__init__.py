"""Corpus preparation for language model training: filtering, deduplication, redaction and packing.

Unless documented otherwise, operators take a DataFrame with an integer `doc_id` column and a `text`
column. They read no other columns, so additional columns can have any name. Null text is treated
as empty, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
