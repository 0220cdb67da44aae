"""Values that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

MODULE = "driftwood_worker_state"


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The value called ``name``, made on first use in this process.

    Functions are sent to workers anew for every task, and their module's variables
    with them; a module of its own lives as long as the process.
    """
    state = sys.modules.setdefault(MODULE, ModuleType(MODULE))
    if name not in vars(state):
        setattr(state, name, make())
    return getattr(state, name)
