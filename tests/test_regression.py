"""The closed-form elastic net agrees with MLlib; split and metrics behave as stated."""

from __future__ import annotations

import hashlib

import pytest

from hearth.operators import regression
from hearth.plans import modeling
from hearth.sources import read_table
from tests.compare import data_dir


def _toy(spark, rows):
    return spark.createDataFrame(rows, "zipcode string, state string, x double, y double")


@pytest.mark.parametrize("rows", [
    [(str(i), "CA", float(i), 3.0 * i + 5.0 + (i % 3)) for i in range(40)],
    [(str(i), "CA", float(i * i), -2.0 * i + (i % 5)) for i in range(30)],
    [(str(i), "CA", float(i), 0.001 * (i % 2)) for i in range(20)],
])
def test_closed_form_matches_mllib(spark, rows):
    df = _toy(spark, rows)
    closed = regression.fit_elastic_net(df, "x", "y")
    mllib = regression.fit_mllib(df, "x", "y", max_iter=100)
    assert closed.slope == pytest.approx(mllib.slope, rel=1e-6, abs=1e-9)
    assert closed.intercept == pytest.approx(mllib.intercept, rel=1e-6, abs=1e-6)


def test_constant_feature_and_empty_training(spark):
    df = _toy(spark, [(str(i), "CA", 5.0, float(i)) for i in range(10)])
    model = regression.fit_elastic_net(df, "x", "y")
    assert model.slope == 0.0 and model.intercept == pytest.approx(4.5)
    with pytest.raises(ValueError):
        regression.fit_elastic_net(df.where("x > 100"), "x", "y")


def test_split_rule_is_md5_of_seed_and_zip(spark):
    df = spark.createDataFrame([("90001",), ("01001",), ("10001",)], "zipcode string")
    got = {r["zipcode"]: r["b"] for r in df.select("zipcode", regression.split_bucket(df.zipcode, "42").alias("b")).collect()}
    for zipcode, bucket in got.items():
        assert bucket == int(hashlib.md5(f"42:{zipcode}".encode()).hexdigest()[:8], 16) % 100


def test_report_on_real_tables_matches_mllib(spark):
    folder = data_dir("sf0.1")
    income, listings = read_table(spark, folder, "agi_zip"), read_table(spark, folder, "inventory_zip")
    closed = modeling.regress_price(income, listings).first()
    via_mllib = modeling.regress_price(income, listings, solver="mllib").first()
    assert closed["slope"] == pytest.approx(via_mllib["slope"], rel=1e-4)
    assert closed["intercept"] == pytest.approx(via_mllib["intercept"], rel=1e-4)
    assert closed["train_rows"] + closed["test_rows"] == modeling.train_test_assignment(income, listings).count()
