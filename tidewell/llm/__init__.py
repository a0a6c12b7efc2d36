"""Operators that prepare a text corpus for training language models.

Operators take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as
empty. Other columns are never read, except ``source`` when mixing, so their names cannot collide: reports
omit them, and filters pass them through unchanged. Empty input produces empty output.

A *word* is a sequence of characters other than ASCII whitespace.
"""

from tidewell.session import register_pickle_by_value

register_pickle_by_value(__name__)
