"""Jobs over a folder of tables, one function of (spark, folder) per named query.

Reference SQL for a job, where it can state the result, is kept beside the
jobs as ``<query>.sql`` (see ``reference.py``).
"""
