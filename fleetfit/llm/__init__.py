"""Operators that prepare a text corpus for training language models.

Input documents have an integer ``doc_id`` and a string ``text``. Other columns never affect the
result, regardless of their names. Ids may be duplicated or null: rows are identified by the
composite key of id and text. ``fleetfit.llm.jobs`` applies each operator to a directory of tables.
"""
