"""What a Python worker keeps between its tasks."""

from __future__ import annotations

import sys
from types import ModuleType

NAME = "sweeplab_kept_by_worker"


def kept_by_worker() -> dict:
    """A dictionary that lives as long as the process.

    Functions reach workers by value, each time with new copies of their
    module's variables, so what a module keeps itself is gone with the task.
    """
    return vars(sys.modules.setdefault(NAME, ModuleType(NAME)))
