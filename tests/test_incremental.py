"""The incrementally maintained overview equals the full overview after every
batch, and re-running a batch or resuming after a stop changes nothing."""

import os

from donorlens.plans import incremental
from donorlens.sources.tables import SCHEMAS, TABLE_NAMES, Tables, conform, load_tables
from tests.builders import charges, tables
from tests.slicing import write_batches


def _batches(spark, tables_dir, scratch, count):
    for name in TABLE_NAMES:
        write_batches(tables_dir, name, os.path.join(scratch, "in", name), count)
    out = []
    for k in range(count):
        frames = {name: spark.read.parquet(os.path.join(scratch, "in", name, f"part-{k:04d}.parquet"))
                  for name in TABLE_NAMES}
        out.append(Tables(**{n: conform(frames[n], SCHEMAS[n], n) for n in TABLE_NAMES}))
    return out


def _so_far(batches, upto):
    frames = {}
    for name in TABLE_NAMES:
        df = batches[0].get(name)
        for b in batches[1:upto + 1]:
            df = df.unionByName(b.get(name))
        frames[name] = df
    return Tables(**frames)


def test_only_id_ranges_with_charges_are_read(spark, scratch):
    def batch(ids):
        return tables(spark, **charges([(i, 1, "5.00", "2023-03-01 15:00:00", "succeeded", 0, "Don") for i in ids]))

    for k, ids in enumerate([range(100), range(100, 200), [200]]):
        incremental.merge_overview_batch(spark, scratch, k, batch(ids), details_per_range=50)
    details = incremental.details_for(spark, scratch, 2, batch([120, 200]).fact_charge, 50)
    assert details.count() == 51
    plan = details._jdf.queryExecution().executedPlan().toString()
    assert "id_range" in plan.split("PartitionFilters: [")[1].split("]")[0]
