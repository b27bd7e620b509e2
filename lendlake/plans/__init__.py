"""The jobs. Each takes a session and a source of tables and returns a DataFrame.

Where SQL can state a job's result, a ``.sql`` file of the same name lies beside its module. It
says in the plainest form what the job computes, runs on DuckDB, and the tests compare the two.
"""
