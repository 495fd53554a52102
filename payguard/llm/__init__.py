"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame-in, DataFrame-out functions; ``reports``
applies them to the stored tables. Nothing else in payguard imports this package.
"""
