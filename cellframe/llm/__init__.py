"""Operators that prepare text for training language models.

Each module holds one operator with its general interface, and the job that
applies it to the tables of a data folder, a function ``(spark, data_dir)``.
"""
