"""Operators that turn a web crawl into training data for language models.

A corpus is a table with ``doc_id`` and ``text`` columns. Both may contain nulls and duplicates,
and other columns may have any name. Nothing else in the library depends on this
package.
"""
