"""postmend: find failed payment postings and re-post them with Spark.

The library selects payments stuck in a failed posting status against a rule
table, cleans and decrypts their fields, reshapes them into nested JSON
requests, stages those requests for review, delivers them to the payment
service in parallel, and reconciles the results into a ledger, an audit report
and a new payment snapshot.

Everything is expressed as DataFrame transformations so that Catalyst plans
the scans, joins and aggregations; Python runs only inside Arrow-batched
tasks that talk to remote services or pretty-print JSON for humans.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Python tasks (pandas UDFs and
# mapInPandas bodies) are shipped by value, so executors need no installed
# copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
