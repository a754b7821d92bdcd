"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* All input rows and columns are preserved, and result columns are appended. A result column
  replaces an input column of the same name; no other column names are reserved.
* Null text is treated as empty. Text is never truncated.
* A null ``doc_id`` is a valid id and sorts first. Rows with the same id and text get the
  same result.
* Empty input produces empty output.
"""
