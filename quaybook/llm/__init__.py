"""Prepare text corpora for training language models.

The operators take ``documents``: a DataFrame with an integer ``doc_id``, a ``text`` and any extra
columns. The following rules apply to all operators; each documents its own additional rules:

- Rows with a null ``doc_id`` cannot be identified in a result, so they are dropped.
- Rows with the same ``doc_id`` represent one document, not separate duplicate documents.
- Null text is treated as empty. Texts are never truncated, regardless of length.
- Extra columns may have any name. Reports omit them; filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Unless the session sets ``spark.sql.execution.arrow.maxBytesPerBatch``, it is set to 8 MB.
"""
