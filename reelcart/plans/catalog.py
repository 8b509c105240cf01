"""Registry of all jobs by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelcart.plans import frames, rating_files, ratings, shop, streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (rating_files, ratings, shop, frames, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
