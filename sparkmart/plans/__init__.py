"""Runnable jobs.

Every job takes a session and the folder of raw tables, and returns a DataFrame. Those that write
also take a ``warehouse``; without one they use a fresh scratch warehouse in the shared folder.

Next to nearly every job lies an ``.sql`` file that states its result in one piece of DuckDB SQL,
without any stored state. The tests hold the job to it.
"""
