"""Ordered per-key scans for recurrences Spark windows cannot express.

Some business rules are recurrences whose next state depends non-linearly on
the previous one, such as billing periods that run out before a plan change
takes effect. Spark has no window function for these, so the rows are hash-partitioned by key, sorted within partitions by
(key, order), and scanned once per partition with ``mapInPandas``. A key's
rows may straddle Arrow batches; the scan carries the unfinished key over to
the next batch. There is no per-key serialization round trip, unlike
``applyInPandas``, and memory per task is one key's rows plus one batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

OUTPUT_CHUNK = 10_000


def scan_groups(df: DataFrame, key: str, order: Sequence[str],
                fn: Callable[[object, list[tuple]], Iterable[tuple]],
                schema: str) -> DataFrame:
    """Apply ``fn(key_value, rows)`` to each key's rows in ``order``.

    ``rows`` are tuples in ``df.columns`` order; ``fn`` returns output tuples
    matching ``schema`` (a DDL string).
    """
    import pandas as pd

    columns = list(df.columns)
    names = [f.strip().split(" ")[0] for f in re.split(r",(?![^()]*\))", schema)]
    key_pos = columns.index(key)
    ordered = df.repartition(key).sortWithinPartitions(key, *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        current, pending = None, []
        for pdf in batches:
            values = [pdf[c].tolist() for c in columns]
            for row in zip(*values):
                k = row[key_pos]
                if pending and k != current:
                    out.extend(fn(current, pending))
                    pending = []
                current = k
                pending.append(row)
            if len(out) >= OUTPUT_CHUNK:
                yield pd.DataFrame(out, columns=names)
                out = []
        if pending:
            out.extend(fn(current, pending))
        if out:
            yield pd.DataFrame(out, columns=names)

    return ordered.mapInPandas(run, schema)
