"""Built-in jobs that run on a `Dataset` directory, each a function of `(spark, data_dir)`.

Jobs that persist tables write to the store at `output_dir`, or to scratch space if it is omitted,
and return the stored result. A job's `<JOB>_SQL` constant is the equivalent DuckDB reference query,
used to independently verify the result for the default parameters.
"""
