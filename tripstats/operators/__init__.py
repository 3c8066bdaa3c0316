"""General-purpose ``DataFrame -> DataFrame`` transformations, for use with ``DataFrame.transform``.

Operators that take ``by`` compute results for every group in one job, or for the whole table if ``by`` is empty. A
group for which a statistic is undefined gets nulls; it never fails the job.
"""
