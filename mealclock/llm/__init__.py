"""Operators that turn a raw text corpus into training data for language models.

They take documents with the columns ``doc_id`` and ``text``. Nothing else in the library depends
on this package.
"""

from mealclock.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
