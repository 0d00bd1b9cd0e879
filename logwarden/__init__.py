"""Log analytics and login alerting on Apache Spark.

* ``functions``  column expressions: time arithmetic, text fields, group keys
* ``sources``    tables, topics and the three log line formats
* ``sinks``      day-partitioned tables, keyed tables and the key-value store
* ``operators``  reusable DataFrame transformations
* ``plans``      batch jobs and reports
* ``streaming``  streaming jobs
* ``llm``        text corpus preprocessing; no other subpackage depends on it
* ``cli``        command-line interface for running any job in the ``catalog``
"""

__version__ = "0.1.0"
