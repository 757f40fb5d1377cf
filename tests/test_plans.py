"""Plan checks: filters reach the scan, columns are pruned, Python runs only in the replay."""

import re

from conftest import data_dir
from musterboard.operators.decode import decode_rows
from musterboard.plans import calendar, upkeep
from musterboard.sources.tables import SCHEMAS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_board_date_filter_is_pushed_to_the_scan(spark):
    plan = plan_of(calendar.signup_board(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThan(event_date" in plan


def test_week_schedule_prunes_columns_and_pushes_bounds(spark):
    plan = plan_of(calendar.week_schedule(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(event_date" in plan and "LessThanOrEqual(event_date" in plan
    assert "ReadSchema: struct<ao_channel_id:string,ao_display_name:string,ao_location_subtitle:string>" in plan


def test_no_python_in_reports(spark):
    for job in (calendar.upcoming_slots, calendar.week_grid, upkeep.region_week_summary, upkeep.conform_slots):
        plan = plan_of(job(spark, data_dir("sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_top_five_uses_partial_group_limit(spark):
    assert "WindowGroupLimit" in plan_of(calendar.upcoming_slots(spark, data_dir("sf0.001")))


def test_decoding_compiles(spark):
    """The JVM only compiles methods of up to 8,000 bytes; longer ones run several times slower."""
    clicks = spark.createDataFrame([(1, "U1", "north", None, None, "{}")], SCHEMAS["interactions"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the code is made only when the job runs
    try:
        plan = decode_rows(clicks, venue_fields=True)._jdf.queryExecution()
        code = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= 8000
