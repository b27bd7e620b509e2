"""Operators that turn a raw corpus into training data for language models.

Each module implements one DataFrame operator; ``queries`` applies them to a directory of tables.
Unless documented otherwise, all operators follow these conventions:

* Texts are processed in full, without truncation. Null text is treated as empty.
* Ids are integers. Duplicate rows and null ids are allowed; each row still gets its own result.
* Empty input produces an empty result with the usual schema.
* Added columns overwrite input columns of the same name; all other columns are preserved.
* Intermediate tables are written to ``spark.checkpoint.dir`` to tolerate executor loss.
"""
