"""Columns of the caller whose names an operator uses itself."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_own_columns(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For an operator on a table that adds columns with a leading underscore: any other column of the table may have such a name too.

    The operator sees these columns under other names, and they come back with their own names and values. A column
    that the operator adds gets one more underscore if its name is taken.
    """

    @wraps(work)
    def run(docs: DataFrame, *args, **settings) -> DataFrame:
        taken = [name for name in docs.columns if name.startswith("_")]
        if not taken:
            return work(docs, *args, **settings)
        prefix = "own"
        while any(name.lower().startswith(prefix) for name in docs.columns):
            prefix += "n"
        apart = {name: f"{prefix}{k}" for k, name in enumerate(taken)}
        new = lambda value: apart.get(value, value) if isinstance(value, str) else value
        out = work(docs.withColumnsRenamed(apart), *map(new, args), **{key: new(value) for key, value in settings.items()})
        back, names = {other: name for name, other in apart.items()}, []
        for name in out.columns:
            if name not in back:
                while name in taken:
                    name = f"_{name}"
            names.append(back.get(name, name))
        return out.toDF(*names)

    return run
