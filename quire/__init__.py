"""quire: order reports, link ranking and linear spam scoring as Spark DataFrame jobs.

Subpackages:

* ``sources``   - readers and writers for the tables and the raw text formats
* ``functions`` - column expressions shared by the jobs (dates, money, ids)
* ``operators`` - reusable DataFrame building blocks (size-checked joins, ranking,
  positions, one-pass training)
* ``plans``     - the batch jobs themselves, one function per job
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
