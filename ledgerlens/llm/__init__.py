"""Operators that turn raw text into training data for language models.

Operators read only their documented input columns, so extra columns never cause name collisions.
Unless documented otherwise, null text is treated as empty, a null ``doc_id`` sorts last, and empty
input produces an empty result with the usual schema.
"""

import sys

from ledgerlens.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
