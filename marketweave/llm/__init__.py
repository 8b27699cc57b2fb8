"""Text preparation for language model training: extraction, filtering, deduplication and output.

Nothing else in the library depends on this package. Its operators share three conventions:

* They read ``doc_id`` and ``text`` from documents, or ``page_id``, ``url`` and ``html`` from pages.
* Operators that add columns overwrite existing columns of the same name and preserve all others.
* An empty input produces an empty result.
"""
