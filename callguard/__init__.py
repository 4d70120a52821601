"""callguard: integrity gate and trust-signal analytics for contact-center call logs on Spark.

The package is a set of composable DataFrame transformations:

* ``functions`` -- Column -> Column helpers (coercion, hashing, scoring expressions).
* ``sources`` -- readers and writers (Parquet tables, CSV exports, JSON summaries) and
  schema resolution of aliased columns.
* ``operators`` -- DataFrame -> DataFrame steps: the integrity gate, duplicate policies,
  pseudonymization, feature engineering, summaries, rankings and distributions.
* ``plans`` -- end-to-end batch jobs that chain operators and write their outputs.
* ``streaming`` -- incremental versions of the gate and repeat-contact counting.
* ``reports`` -- the registered reports, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
