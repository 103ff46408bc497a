"""Preparation of text corpora for training language models.

Each module holds one operator, as functions of DataFrames or columns, and the job that
applies it to a folder of tables.
"""
