"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents
otherwise, words are delimited by ASCII whitespace and null text has no words.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

from marketheat.runtime import register_module_by_value

register_module_by_value(__name__)
