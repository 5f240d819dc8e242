"""Training-corpus preparation: cleaning, de-duplication, scoring and tokenising of text.

Every operator takes a DataFrame of documents and the names of its id and text
columns. Operators that keep one row per input row return ``record``, a struct
with all columns of the input row, beside their own columns, so an input column
can have any name without clashing with a result.
"""
