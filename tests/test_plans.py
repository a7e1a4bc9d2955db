"""Plan shape: the mart runs without Python evaluation or cartesian
products, and the year filter of the key list reaches the Parquet scan."""

from catalog_analytics import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_stays_in_the_jvm(spark, data_dir):
    plan = _plan(jobs.set_review_price_mart(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_year_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(jobs.set_keys_for_years(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [In(year" in plan


def test_mart_reads_only_needed_price_columns(spark, data_dir):
    plan = _plan(jobs.set_review_price_mart(spark, f"{data_dir}/sf0.01"))
    assert "tags" not in plan and "urlretailpricehistorypln" not in plan


def test_per_set_sample_limits_rows_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.sample_reviews_per_set(spark, f"{data_dir}/sf0.01"))
    limit_at = plan.find("WindowGroupLimit")
    assert limit_at != -1
    assert plan.count("WindowGroupLimit") >= 2 or "Exchange" in plan[plan.find("WindowGroupLimit", limit_at + 1):]


def test_price_choice_combines_map_side(spark, data_dir):
    plan = _plan(jobs.dedupe_set_prices(spark, f"{data_dir}/sf0.01"))
    assert "Partial" in plan or plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
