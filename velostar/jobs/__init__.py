"""Runnable jobs.  Each takes ``(spark, raw_dir)``, reads the raw tables under
``raw_dir`` and returns a DataFrame; jobs that publish tables write them under
the session's shared folder first.  Where a job's result can be stated in
plain SQL over the raw tables, the module carries that SQL as a constant
named after what it computes, for testing the job against another engine.
"""
