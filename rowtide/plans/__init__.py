"""Prebuilt jobs that run on a directory of tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write also take `out`, the
directory for their tables and progress state. Rerunning with the same `out` resumes the job;
omitting it starts a new run under the session's checkpoint directory.
"""
