"""Physical plan properties: column pruning, no Python in the cleaning path, no shuffle in the jobs."""

from __future__ import annotations

from vitrine import jobs
from vitrine.plans import silver


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_two_columns(spark, sf0001):
    plan = plan_text(jobs.rating_by_platform(spark, sf0001))
    assert "ReadSchema: struct<Plataforma:string,Comentario:string>" in plan


def test_silver_transforms_stay_in_the_jvm_without_shuffle(spark, sf0001):
    for frame in (silver.sales_frame, silver.inventory_frame, silver.social_frame):
        plan = plan_text(frame(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        fact_side = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
        # The only shuffles allowed are inside the tiny lookup builds under a broadcast.
        assert all("hashpartitioning(Nome_estado" in l or "hashpartitioning(Produto" in l for l in fact_side), fact_side


def test_report_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(jobs.inventory_bad_dates(spark, sf0001))
    assert "ReadSchema: struct<Data:string>" in plan


def test_latest_values_use_partial_aggregation(spark, sf0001):
    # A product with a large share of the readings is reduced inside each map task before the shuffle.
    plan = plan_text(jobs.latest_stock_per_product(spark, sf0001))
    assert "partial_max(struct(" in plan and "Window" not in plan


def test_top_posts_limit_each_task_before_the_shuffle(spark, sf0001):
    plan = plan_text(jobs.top_posts_by_reach(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_reports_never_sort_the_whole_input_in_one_task(spark, sf0001):
    plan = plan_text(jobs.top_customers(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
