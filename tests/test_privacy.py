"""The copy of the tables without personal details."""

import re
from collections import defaultdict

import pytest

from donorlens.functions.columns import ReportWindow
from donorlens.plans import  privacy
from donorlens.sources.tables import load_tables
from tests.builders import tables
from tests.helpers import data_dir

# Secrets made up for the tests.
SECRET, OTHER = "a secret for tests", "another one"
COLUMNS = ["id_customer_stripe", "email", "firstname", "lastname"]


@pytest.fixture(scope="module")
def copied(spark, tmp_path_factory):
    original = load_tables(spark, data_dir("sf0.01"))
    folder = f"{tmp_path_factory.mktemp('copy')}/tables"
    privacy.pseudonymised_tables(original, folder, SECRET)
    return original, load_tables(spark, folder)


def test_equal_values_stay_equal_and_no_detail_is_left(copied):
    before, after = ({r.id_customer: r for r in t.dim_customer.collect()} for t in copied)
    assert len(before) == len(after)
    for name in COLUMNS:
        fold = (lambda v: v) if name == "id_customer_stripe" else (lambda v: None if v is None else v.lower())
        pairs = {(fold(before[i][name]), fold(after[i][name])) for i in before}
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs) > 10
        assert all(a == b for a, b in pairs if a is None or not a.strip())
        assert not {a.strip() for a, _ in pairs if a and a.strip()} & {b.strip() for _, b in pairs if b}


def test_white_space_case_and_secrets(spark):
    values = [None, "", " ", "\t ", "Ann", "ANN", " Ann", "Ann \n", "a b", "é", "é"]
    rows = [(i, v, v, v, v, "F", None) for i, v in enumerate(values)]
    customers = tables(spark, dim_customer=rows).dim_customer
    first, again, other = ({r.id_customer: r for r in privacy.pseudonymised_customers(customers, s).collect()} for s in (SECRET, SECRET, OTHER))
    assert first == again
    groups = defaultdict(set)
    for i, value in enumerate(values):
        for name in COLUMNS:
            new = first[i][name]
            if value is None or not value.strip():
                assert new == value
                continue
            assert re.match(r"\s*", new)[0] == re.match(r"\s*", value)[0] and re.search(r"\s*$", new)[0] == re.search(r"\s*$", value)[0]
            assert new.strip() != other[i][name].strip()
            groups[name, value.strip() if name == "id_customer_stripe" else value.strip().lower()].add(new.strip())
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups) == 4 * 4 + 1
    with pytest.raises(ValueError, match="empty"):
        privacy.pseudonymised_customers(customers, "")


def test_the_secret_is_not_in_the_plan(spark):
    df = privacy.pseudonymised_customers(tables(spark).dim_customer, SECRET)
    padded = "".join(f"{b ^ 0x36:02x}" for b in SECRET.encode())
    plan = df._jdf.queryExecution().toString().lower()
    assert SECRET not in plan and padded not in plan
