"""Look up a job of the library by its name."""

from __future__ import annotations

from casebook.plans import banking, clickstream, delivery, integrity, interests, retail, subscriptions, weekly
from casebook.streaming import jobs as streams

MODULES = (retail, banking, subscriptions, weekly, clickstream, delivery, integrity, interests, streams)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
