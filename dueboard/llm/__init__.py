"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Nothing else in the library
imports this package.
"""

import sys

from dueboard.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
