"""Operations that turn a document corpus into training data for language models.

Each module holds one operation as functions over DataFrames; ``jobs`` applies them to
the tables of a data folder.
"""
