"""Runnable jobs: each takes a ``SparkSession`` and the folder of raw tables.

Jobs compose operators into one lazy plan and return a DataFrame; jobs whose
purpose is a table write it first and return it as read back.
"""
