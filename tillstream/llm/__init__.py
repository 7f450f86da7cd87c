"""Operators that prepare text for training language models.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with
each job, so it does not need to be installed on the executors.
"""

from tillstream.session import register_pickle_by_value

register_pickle_by_value(__name__)
