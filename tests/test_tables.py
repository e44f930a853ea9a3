"""Settings that follow the size of the tables."""

from donorlens.sources import tables

FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_shuffles_start_with_parts_for_the_size_of_the_tables(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    tables.fit_shuffles(session, 3 * tables.BYTES_PER_PART)
    assert session.conf.get(FIRST_PARTS, None) is None
    tables.fit_shuffles(session, 50 * tables.BYTES_PER_PART)
    assert session.conf.get(FIRST_PARTS) == "50"
    tables.fit_shuffles(session, 20 * tables.BYTES_PER_PART)
    assert session.conf.get(FIRST_PARTS) == "50"


def test_tasks_over_large_tables_read_a_bounded_share(spark):
    shares = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")
    session = spark.newSession()
    tables.fit_shuffles(session, tables.LARGE_PART)
    assert [session.conf.get(name, None) for name in shares] == [None, None]
    session.conf.set(shares[0], "8m")
    tables.fit_shuffles(session, tables.LARGE_PART + 1)
    assert [session.conf.get(name) for name in shares] == ["8m", str(tables.BYTES_PER_TASK)]


def test_a_busy_customers_part_is_cut_once_it_exceeds_what_a_task_reads(spark):
    skewed = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    session = spark.newSession()
    tables.fit_shuffles(session, tables.LARGE_PART + 1)
    assert session.conf.get(skewed) == str(tables.BYTES_PER_TASK)
    session.conf.set(skewed, "32m")
    tables.fit_shuffles(session, tables.LARGE_PART + 1)
    assert session.conf.get(skewed) == "32m"


def test_loading_large_tables_fits_the_shuffles(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "BYTES_PER_PART", 10)
    session = spark.newSession()
    session.createDataFrame([], tables.SCHEMAS["dim_customer"]).repartition(1).write.parquet(f"{scratch}/dim_customer.parquet")
    tables.load_tables(session, scratch, ("dim_customer",))
    size = tables.stored_bytes(session, f"{scratch}/dim_customer.parquet")
    assert size > 0 and int(session.conf.get(FIRST_PARTS)) == size // 10
