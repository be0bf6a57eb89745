"""Mortality and population analytics on Spark.

The package turns case line lists, death registers and census spreadsheets
into stratified tables, attaches population denominators and computes crude
and directly standardised rates, summaries and change-point trends.  Every
job is a lazy DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run inside tasks (pandas UDFs, workbook decoding)
# are shipped by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
