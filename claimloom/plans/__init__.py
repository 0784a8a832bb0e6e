"""Named plans that bind each operator, job, report, model and stream to the tables in a data directory.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output use a new directory
under ``spark.checkpoint.dir``; call the job directly to choose the location. If a plan can be expressed in SQL,
``sql/<name>.sql`` contains the reference query that the tests compare it against.
"""
