"""Jobs and reports that run against an archive.

Each plan takes a session and the archive directory, and returns a DataFrame. Plans that write
tables, topics or checkpoints also take ``output_dir``. Rerunning with the same directory resumes
the previous run without writing duplicates. If it is omitted, output goes to a temporary directory
under ``spark.checkpoint.dir``.

Where a plan's result can be expressed in SQL, a constant next to it holds the equivalent DuckDB
query, and the tests compare the two.
"""
