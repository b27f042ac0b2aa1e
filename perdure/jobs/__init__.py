"""Ready-to-run jobs over an export directory.

Every job takes `(spark, data_dir)`, or `(spark, inbox)` in `inboxes`, and returns its result as a DataFrame.
Jobs that persist tables also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
The `sql` directory holds equivalent reference queries, which the tests compare against the job results.
"""
