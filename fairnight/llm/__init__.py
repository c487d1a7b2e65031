"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, every operator

* reads only its documented columns, so extra columns are safe regardless of their names;
* expects integer ids and treats null text as an empty string;
* processes each text in full, without truncation;
* returns one row per input row, including duplicate rows and rows with null or duplicate ids;
* returns an empty result for empty input.
"""
