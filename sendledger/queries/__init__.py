"""Predefined queries over a data directory. Each maps ``(spark, data_dir)`` to a DataFrame.

Queries never modify the data directory. Those that write use a scratch store seeded from it
and return the data they read back, which makes them dry runs of the jobs in
``sendledger.plans``.
"""
