"""Objects that a Python worker keeps between its tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType


def kept(purpose: str, version, make: Callable):
    """The object of ``make``, made once per worker. One is kept for each
    purpose; another version takes its place, so memory stays bounded."""
    shelf = vars(sys.modules.setdefault("marketflow_kept", ModuleType("marketflow_kept")))
    if purpose not in shelf or shelf[purpose][0] != version:
        shelf.pop(purpose, None)
        shelf[purpose] = version, make()
    return shelf[purpose][1]
