"""Operators that prepare text corpora for language-model training."""

import sys

from ..functions.tasks import ship_by_value

ship_by_value(sys.modules[__name__])
