"""Operators that prepare text for training language models. See README.md in this directory.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text``, treats
null text as an empty string, and returns no rows for empty input. Extra columns are allowed under
any name: reports drop them and filters pass them through.
"""

from pyspark import cloudpickle

import citytrips

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(citytrips)
