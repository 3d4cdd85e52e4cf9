"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column; some operators also read ``lang`` or
``source``. Reporting operators ignore other columns, while filters and transformations pass them through unchanged.
Nothing else in the library depends on this package.
"""

from doorplate.session import register_pickle_by_value

register_pickle_by_value(__name__)
