"""Text preparation for language model training: extraction, filtering, deduplication, scoring, mixing, tokenization.

Nothing else in the library depends on this package. Its functions are pickled by value with the tasks that call
them, so executors need its third-party dependencies but not the package itself.
"""

from shelfscout.session import register_pickle_by_value

register_pickle_by_value(__name__)
