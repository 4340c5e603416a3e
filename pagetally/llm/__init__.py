"""Preparation of language-model training text: filters, joins, scans, tokenisers and archives.

Every module holds one operator. Operators take and return DataFrames; the
``(spark, folder)`` functions apply them to the ``documents`` or ``pages``
table of a folder. Rules that hold for all of them:

- a NULL text counts as an empty one, and a row with a NULL id keeps its row;
- an empty table gives an empty result with the same columns;
- where an input column bears the name of a column that an operator adds, the
  operator's column replaces it; all other columns pass through.
"""
