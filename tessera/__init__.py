"""tessera: batch analytics on Spark for share prices, restaurant feeds and a film-rental store.

Every operator is a function from DataFrames (and plain parameters) to a DataFrame built from
built-in Spark expressions, so Catalyst can prune, push down and plan it.  Jobs that read a
folder of tables, or that write results, live in :mod:`tessera.plans` and
:mod:`tessera.streaming`.
"""

__version__ = "0.1.0"
