"""Operators that prepare a text corpus for training language models.

Each module implements all or part of one DataFrame transformation, and ``queries``
applies them to the corpus tables. Nothing else in the library depends on this subpackage.
"""

from tradeledger.workers import register_pickle_by_value

register_pickle_by_value(__name__)
