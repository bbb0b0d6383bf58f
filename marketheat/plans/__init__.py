"""Ready-made queries, each a function of a session and the folder that holds the inputs.

A query that runs a job gives it a fresh results folder under the session's checkpoint folder and
returns what the job stored. The ``*_sql`` modules state the same results in DuckDB SQL; the tests
compare the two.
"""
