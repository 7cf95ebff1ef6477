"""Text preprocessing operators for language model training. No other package depends on them.

All operators handle edge cases as follows, and each documents any additional behaviour:

* Texts are read in full. Python worker memory scales with the longest text, not the batch size.
* Empty input produces an empty result with the usual schema.
* Duplicate rows and duplicate or null ids get no special handling.
* An output column replaces any input column with the same name (case-insensitive). All other
  columns pass through unchanged, regardless of name or contents.
"""
