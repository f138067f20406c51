"""Pipeline jobs. Each runs operators, writes their output tables to a workspace, and ends with an evidence record.

A job that fails a data quality check returns normally with a failed verdict. It raises `Refused` only
when continuing would publish incorrect data or overwrite existing output.
"""
