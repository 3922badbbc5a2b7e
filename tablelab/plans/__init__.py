"""Named jobs, one module per subject area.

Each job has a transformation that takes and returns DataFrames and a
``(spark, data_dir)`` entry that reads the declared input tables from
``data_dir`` and returns the job's result without acting on it.
"""
