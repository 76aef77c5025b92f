"""Reading raw text files, positional CSV and SQL views."""

from __future__ import annotations

from pyspark.sql import functions as F

from hearth.functions import join_fields
from hearth.operators import cleaning
from hearth.plans import national
from hearth.schemas import INCOME_TABLE
from hearth.sources import files, read_table
from tests.compare import assert_same_rows, data_dir


def test_text_files_clean_like_the_line_table(spark, scratch):
    lines = read_table(spark, data_dir("odd"), "agi_lines")
    paths = {}
    for year in [2016, 2018]:
        path = f"{scratch}/agi_{year}.csv"
        lines.where(f"tax_year = {year}").select("value").coalesce(1).write.text(path)
        paths[year] = path
    raw = files.read_income_files(spark, paths)
    expected = cleaning.clean_income(lines.where("tax_year IN (2016, 2018)"))
    assert_same_rows([tuple(r) for r in cleaning.clean_income(raw).collect()],
                     [tuple(r) for r in expected.collect()])


def test_positional_csv_and_views(spark, scratch):
    income = read_table(spark, data_dir("sf0.001"), "agi_zip")
    path = f"{scratch}/income_csv"
    income.select(join_fields([F.col(c) for c in income.columns]).alias("value")).write.text(path)
    back = files.read_positional_csv(spark, path, INCOME_TABLE)
    assert back.schema == INCOME_TABLE
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in income.collect()])
    files.register_views({"income_view": back})
    via_sql = spark.sql("SELECT zipcode, count(*) AS n FROM income_view GROUP BY zipcode")
    assert via_sql.count() == income.select("zipcode").distinct().count()
    renamed = files.rename_positional(spark.createDataFrame([(1, 2)]), ["a", "b"])
    assert renamed.columns == ["a", "b"]
    assert national.zip_income_totals(back).count() > 0
