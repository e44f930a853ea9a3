"""Cut a stored table into consecutive files, as if its rows arrived in batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from donorlens.sources.tables import table_path


def write_batches(tables_dir: str, table: str, folder: str, batches: int, first: int = 0,
                  last: int | None = None) -> list[str]:
    """Write slices `first`..`last`-1 of `batches` equal consecutive slices as files.

    File modification times follow the slice order, which is the order a file
    stream picks them up in.
    """
    data = pq.read_table(table_path(tables_dir, table))
    n = data.num_rows
    bounds = [n * k // batches for k in range(batches + 1)]
    os.makedirs(folder, exist_ok=True)
    written = []
    for k in range(first, batches if last is None else last):
        path = os.path.join(folder, f"part-{k:04d}.parquet")
        pq.write_table(data.slice(bounds[k], bounds[k + 1] - bounds[k]), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        written.append(path)
    return written
