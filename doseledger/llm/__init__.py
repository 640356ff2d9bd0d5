"""Text corpus preparation for language model training: cleaning, deduplication, tokenisation and data layout.

Each operator takes and returns DataFrames; ``queries`` applies them to a folder of tables. Nothing else
in the library depends on this package.

All operators treat null text as an empty string and decode invalid UTF-8 bytes as U+FFFD. An operator that
adds columns overwrites input columns with the same names; no other input column names are reserved.
"""
