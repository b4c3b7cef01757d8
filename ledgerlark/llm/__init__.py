"""Jobs that prepare text corpora for language-model training.

Each module is one operator: a function from DataFrames to a DataFrame, plus a thin runner that
applies it to the tables under a root folder.
"""
