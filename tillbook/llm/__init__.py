"""Text corpus preparation for language-model training: scans, filters, deduplication, packing.

Documents are rows with `doc_id` and `text` columns. Unless an operator documents otherwise, null
text is treated as empty, null or duplicate `doc_id` values get no special handling, empty input
produces an empty result, and extra columns are ignored regardless of name.
"""
