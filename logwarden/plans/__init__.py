"""Batch jobs and reports.

Each job takes a SparkSession and a table source and returns a DataFrame. Jobs that write data take
an ``output`` folder, which defaults to a temporary folder scoped to the application. Each ``_sql``
module holds the plain SQL reference queries used to test its sibling module.
"""
