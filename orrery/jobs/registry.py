"""Job names mapped to their functions, for tools that run jobs by name.

A job is a public function of the modules of ``orrery.jobs`` listed below whose parameters are exactly ``(spark, location)``.
"""

from __future__ import annotations

import inspect

from orrery.jobs import census, clinical, cohort_library, modeling, population


def _jobs_of(module) -> dict:
    found = {}
    for name, fn in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "location"]:
            found[name] = fn
    return found


JOBS = {name: job for module in (clinical, cohort_library, modeling, population, census) for name, job in _jobs_of(module).items()}
