"""Jobs that prepare text for training language models.

One module per job.  Each takes DataFrames with the columns it names and
ignores any others.  The ``*_query`` functions apply a job to the tables in one
folder.
"""
