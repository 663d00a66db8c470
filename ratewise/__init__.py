"""ratewise: ratings analytics and product recommendation on Apache Spark.

Every public function takes and returns DataFrames (or writes tables) so that
the work is planned by Catalyst and runs distributed.  The package is laid out
by role:

* ``ratewise.sources``    declared schemas, feed ingestion, stored tables, the
                          key-value store table and the run log;
* ``ratewise.functions``  column expressions shared by many operators;
* ``ratewise.operators``  the relational building blocks (statistics,
                          dictionaries, profiles, split, models, evaluation,
                          experiment analytics, serving, export);
* ``ratewise.plans``      the batch jobs and ready-made queries over a folder
                          of input tables;
* ``ratewise.streaming``  Structured Streaming versions of the ingest,
                          profile, popularity and serving jobs.
"""

__version__ = "0.1.0"
