"""quarry: batch and streaming text, log, purchase, number and tree analytics on Spark.

Every operator is a function from DataFrame to DataFrame built on Spark's
built-in expressions, so Catalyst plans the work and it stays distributed.
Jobs that bind operators to tables live in :mod:`quarry.plans`; streaming
versions live in :mod:`quarry.streaming`.
"""

__version__ = "0.1.0"
