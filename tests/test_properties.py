"""Properties that must hold whatever the partitioning."""

from pyspark.sql import functions as F

from emberline.operators import model
from emberline.plans import nyc


def test_ids_gap_free_and_independent_of_partitioning(spark, data_root):
    recs = nyc.records(spark, f"{data_root}/sf0.01")
    a = {r.seq: r.fire_id for r in nyc.numbered_facts(recs).select("seq", "fire_id").collect()}
    b = {r.seq: r.fire_id for r in nyc.numbered_facts(recs.repartition(13)).select("seq", "fire_id").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    assert [a[s] for s in sorted(a)] == list(range(1, len(a) + 1))


def test_small_buckets_give_the_same_ids(spark, data_root):
    from emberline.operators.clean import nyc_facts
    from emberline.operators.keys import number_rows, seq_bucket

    recs = nyc.records(spark, f"{data_root}/sf0.01")
    wide = {r.seq: r.fire_id for r in number_rows(nyc_facts(recs), ["seq"], "fire_id").collect()}
    narrow = {r.seq: r.fire_id for r in number_rows(nyc_facts(recs), ["seq"], "fire_id", bucket=seq_bucket("seq", 100)).collect()}
    assert wide == narrow


def test_counts_sum_to_facts_with_a_borough(spark, data_root):
    data_dir = f"{data_root}/odd"
    counts = nyc.fires_per_neighborhood(spark, data_dir).agg(F.sum("num_fires")).first()[0]
    facts = nyc.numbered_facts(nyc.records(spark, data_dir), ["incident_borough"])
    assert counts == facts.where(F.col("incident_borough").isNotNull()).count()


def test_plans_have_no_python_udf(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for job in (nyc.nyc_fires, nyc.fires_per_neighborhood, nyc.avg_response_by_period, nyc.bridge_positional):
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_rows_never_gather_in_one_partition(spark, data_root):
    recs = nyc.records(spark, f"{data_root}/sf0.001")
    plan = nyc.numbered_facts(recs)._jdf.queryExecution().executedPlan().toString()
    # Only the per-bucket totals (one row per bucket) are ordered in one partition.
    assert "hashpartitioning(_bucket" in plan


def test_left_join_chain_keeps_members_without_fires(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "neighborhood_id long, neighborhood string")
    bridge = spark.createDataFrame([(10, 1), (11, 1)], "fire_id long, neighborhood_id long")
    facts = spark.createDataFrame([(10,)], "fire_id long")
    got = sorted(tuple(r) for r in model.left_join_chain(dim, bridge, facts).collect())
    assert got == [(1, "A", 10, 10), (1, "A", 11, None), (2, "B", None, None)]


def formatted_plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_fact_scan_pushes_filters_and_prunes_columns(spark, data_root):
    plan = formatted_plan(nyc.nyc_fires(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [EqualNullSafe(incident_classification_group,Structural Fires), EqualNullSafe(valid_incident_rspns_time_indc,Y)]" in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert read and all("alarm_box_location" not in line and "incident_borough" not in line for line in read)


def test_only_bucket_totals_pass_through_one_partition(spark, data_root):
    plan = nyc.nyc_fires(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single
    for i in single:
        below = "\n".join(lines[i + 1 : i + 4])
        assert "HashAggregate(keys=[_bucket" in below, below


def test_workspaces_live_under_the_checkpoint_folder(spark):
    from emberline.session import checkpoint_root, new_workspace

    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root == configured.rstrip("/")
    first, second = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert first.startswith(root) and second.startswith(root) and first != second
