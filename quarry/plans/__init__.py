"""Jobs: one function of ``(spark, folder)`` per query, over the parquet tables in ``folder``.

``text_jobs`` (word counts, search, line statistics), ``index_jobs``
(term frequencies, inverted index), ``purchase_jobs``, ``log_jobs``,
``number_jobs``, ``name_jobs`` (names and student records), ``tally_jobs``
(counter maps) and ``tree_jobs`` (forests). Each module keeps, beside its
jobs, DuckDB SQL constants that state the expected result of a job.
"""
