"""Repaired customer records, and that the reports take them."""

from decimal import Decimal

from pyspark.sql import functions as F

from donorlens.plans import records
from donorlens.functions.columns import ReportWindow
from donorlens.sources.tables import load_tables
from tests.builders import charges, tables, ts

WINDOW = ReportWindow.of(as_of="2023-07-01")


def test_latest_filled_names_win(spark):
    people = [(1, "a", "Ann@x.org", "ann", "Roy", "F", ts("2021-01-01 00:00:00")), (2, "b", "ann@x.org", "Anne", " ", "\t", ts("2022-01-01 00:00:00")),
              (3, "c", "ANN@x.org", "ANN", "Roy", None, None), (4, "d", " ", "No", "Mail", None, None),
              (5, "e", "bo@x.org", " ", None, "", None), (6, "f", "cy@x.org", None, "Li", "M", None), (7, "g", "cy@x.org", "Cy", None, "m", None)]
    got = {r.id_customer: (r.firstname, r.lastname, r.gender, r.changed) for r in records.member_master_records(tables(spark, dim_customer=people)).collect()}
    assert got == {1: ("ann", "Roy", "F", False), 2: ("ann", "Roy", "F", True), 3: ("ann", "Roy", "F", True), 4: ("No", "Mail", None, False),
                   5: (None, None, None, True), 6: ("Cy", None, "m", True), 7: ("Cy", None, "m", False)}


def test_emails_are_found_by_provider_id_then_name(spark):
    people = [(1, "p", None, "Zoé", "Roy", None, None), (2, "p", "One@x.org ", "X", "Y", None, None),
              (3, "q", " ", " ZOÉ", "roy", None, None), (4, "r", "zoe@x.org", "zoe", "ROY", None, None),
              (5, None, "", "Al", "Li", None, None), (6, None, "al@x.org", "al", "li", None, None), (7, None, "al2@x.org", "al", "li", None, None),
              (8, "s", None, None, "Li", None, None), (9, "s", "all@x.org", "A", "A", None, None)]
    people += [(10 + i, None, "all@x.org", "B", f"{i}", None, None) for i in range(3)]
    rows = charges([(1, 3, "5.00", "2023-01-01 00:00:00", "succeeded", 0, None), (2, 3, None, "2023-01-01 00:00:00", "succeeded", 0, None),
                    (3, 3, "5.00", "2023-01-01 00:00:00", "failed", 0, None)])
    t = tables(spark, dim_customer=people, **rows)
    found = records.missing_email_recovery(t)
    assert sorted(map(tuple, found.collect())) == [
        (1, "one@x.org", "provider_id", 1, 0, Decimal("0.00")), (3, "zoe@x.org", "name", 1, 2, Decimal("5.00")),
        (5, None, "name", 2, 0, Decimal("0.00")), (8, None, None, 0, 0, Decimal("0.00"))]
    filled = {r.id_customer: r.email for r in records.with_recovered_emails(t, found).collect()}
    assert filled == {p[0]: p[2] for p in people} | {1: "one@x.org", 3: "zoe@x.org"}
