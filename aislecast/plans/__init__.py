"""The jobs. Each takes a session and a data folder, and returns its main result as a DataFrame.

Jobs that also leave tables, exports or reports take an ``output_dir``; see ``sources.workspace``.
The ``sql`` folder states the exact jobs a second time, as plain DuckDB SQL that the tests compare with.
"""
