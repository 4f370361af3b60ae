"""Sweep tables: specifications expanded into grids, plans, topics and jobs.

The cloud scheduler walks a specification one test at a time; here every
run's grid is produced at once. A grid point is ``seq`` in 0 .. n-1 with axes
in document order, first axis fastest: ``index_i = (seq div stride_i) % size_i``.
All values are computed with integer arithmetic on longs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepstats.functions.json_text import axis_values
from sweepstats.functions.maps import map_last_wins
from sweepstats.functions.params import params_map
from sweepstats.functions.specs import (
    STANDARD_AXES,
    THROUGHPUT_AXIS,
    axis_by_name,
    depletion_fields,
    depletion_text,
    grid_size,
    skip_rule_text,
    with_axes,
    rule_can_run,
)

MB = 1048576
# Record count the tools treat as "unbounded".
UNBOUNDED_RECORDS = 2147483647


def run_specs(executions: DataFrame) -> DataFrame:
    """One row per run with its parsed specification.

    Columns: ``axes`` (see ``with_axes``), ``n`` (grid size), ``block``
    (stride x size of the throughput axis), ``rule_json``/``rule_ok`` (stop
    rule and whether it is well formed), depletion settings, and flags for the
    presence of the throughput axis and of all standard axes.
    """
    spec = F.col("spec_json")
    df = executions.select(
        "run_id", "spec_json",
        skip_rule_text(spec).alias("rule_json"),
        depletion_text(spec).isNotNull().alias("has_depletion"),
        *depletion_fields(spec),
    )
    df = with_axes(df).withColumn("rule_ok", rule_can_run(F.col("rule_json")))
    thr = axis_by_name(F.col("axes"), THROUGHPUT_AXIS)
    names = F.transform("axes", lambda a: a["axis"])
    return df.filter(F.col("axes").isNotNull()).select(
        "*",
        grid_size(F.col("axes")).alias("n"),
        (thr["stride"] * thr["size"]).alias("block"),
        thr.isNotNull().alias("has_throughput"),
        F.forall(F.array(*[F.lit(a) for a in STANDARD_AXES]),
                 lambda a: F.array_contains(names, a)).alias("has_standard"),
    )


def scan_test_specs(executions: DataFrame) -> DataFrame:
    """One row per element of each axis list, keeping the document's axis order."""
    axes = executions.select("run_id", F.explode(axis_values(F.col("spec_json"))).alias("a"))
    return axes.select("run_id", "a.axis", "a.axis_pos", F.posexplode("a.vals").alias("value_index", "value_json"))


def _grid_points(specs: DataFrame) -> DataFrame:
    """Explode each run to its grid points; adds ``seq``, ``series`` and ``values``."""
    seq = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("seq")
    pts = specs.filter(F.col("n") > 0).select("*", seq)

    def idx(a: Column) -> Column:
        return (F.col("seq") / a["stride"]).cast("bigint") % a["size"]

    return pts.select(
        "*",
        (F.col("seq") / F.col("block")).cast("bigint").alias("series"),
        F.transform("axes", lambda a: F.struct(
            a["axis"].alias("axis"), a["key"].alias("key"),
            idx(a).alias("index"),
            F.get(a["raw"], idx(a).cast("int")).alias("raw"))).alias("values"),
    )


def expand_parameter_grid(executions: DataFrame) -> DataFrame:
    """Cartesian product of every specification's axes as index maps."""
    specs = run_specs(executions).filter("has_throughput")
    pts = _grid_points(specs)
    return pts.select(
        "run_id", "seq", "series",
        F.map_from_entries(F.transform("values", lambda v: F.struct(
            v["axis"], v["index"].cast("int")))).alias("axis_indexes"),
    )


def with_standard_values(df: DataFrame, values: str = "values") -> DataFrame:
    """Add typed standard parameter columns from an array of (axis, raw) structs.

    The axis lookup map is projected once and then read ten times.
    """
    lookup = map_last_wins(F.transform(F.col(values), lambda v: F.struct(
        v["axis"].alias("key"), v["raw"].alias("value"))))
    df = df.withColumn("_lookup", lookup)
    lk = F.col("_lookup")

    def num(axis: str) -> Column:
        return F.try_element_at(lk, F.lit(axis)).try_cast("bigint")

    cg = F.from_json(F.try_element_at(lk, F.lit("consumer_groups")),
                     "struct<num_groups:bigint,size:bigint>")
    cp = F.from_json(F.try_element_at(lk, F.lit("client_props")),
                     "struct<producer:string,consumer:string>")
    return df.select(
        "*",
        num("cluster_throughput_mb_per_sec").alias("throughput_mb"),
        num("num_producers").alias("num_producers"),
        cg["num_groups"].alias("num_groups"),
        cg["size"].alias("group_size"),
        cp["producer"].alias("producer_props"),
        cp["consumer"].alias("consumer_props"),
        num("num_partitions").alias("num_partitions"),
        num("record_size_byte").alias("record_size_byte"),
        num("replication_factor").alias("replication_factor"),
        num("duration_sec").alias("duration_sec"),
    ).drop("_lookup")


STANDARD_COLUMNS = [
    "throughput_mb", "num_producers", "num_groups", "group_size", "producer_props",
    "consumer_props", "num_partitions", "record_size_byte", "replication_factor",
    "duration_sec",
]


def _idiv(a: str, b: str) -> str:
    """SQL integer division that is NULL (not an error) for a zero divisor."""
    return f"CASE WHEN {b} <> 0 THEN ({a}) div ({b}) END"


def workload(df: DataFrame) -> DataFrame:
    """Derive rates and record counts from the standard values.

    For throughput T > 0: producer rate = T*2^20 div producers, consumer rate
    = T*2^20 div group size (0 when that is 0), records = rate * duration div
    record size. Otherwise (unthrottled) rates are -1 and records unbounded.
    """
    t = "throughput_mb"
    prod = _idiv(f"{t} * {MB}", "num_producers")
    cons = f"CASE WHEN group_size = 0 THEN 0 ELSE {_idiv(f'{t} * {MB}', 'group_size')} END"
    df = df.withColumns({
        "producer_throughput": F.expr(f"CASE WHEN {t} > 0 THEN {prod} ELSE -1 END"),
        "_consumer_rate": F.expr(f"CASE WHEN {t} > 0 THEN {cons} ELSE -1 END"),
        "num_jobs": F.expr("num_producers + num_groups * group_size"),
    })
    return df.withColumns({
        "num_records_producer": F.expr(
            f"CASE WHEN {t} > 0 THEN {_idiv('producer_throughput * duration_sec', 'record_size_byte')} "
            f"ELSE {UNBOUNDED_RECORDS} END"),
        "num_records_consumer": F.expr(
            f"CASE WHEN {t} > 0 THEN {_idiv('_consumer_rate * duration_sec', 'record_size_byte')} "
            f"ELSE {UNBOUNDED_RECORDS} END"),
        "records_per_sec": F.expr(f"greatest(1, {_idiv('producer_throughput', 'record_size_byte')})"),
    }).drop("_consumer_rate")


PLAN_COLUMNS = [
    "run_id", "seq", "series", *STANDARD_COLUMNS, "producer_throughput",
    "records_per_sec", "num_records_producer", "num_records_consumer", "num_jobs",
]


def plan_points(executions: DataFrame, specs: DataFrame | None = None) -> DataFrame:
    """Grid points of runs whose specification can be planned, with all columns.

    A run is planned when its specification has the eight standard axes and
    its stop rule is absent or well formed; other runs are rejected before
    any test would start.
    """
    specs = run_specs(executions) if specs is None else specs
    pts = _grid_points(specs.filter("has_standard AND rule_ok"))
    return workload(with_standard_values(pts))


def build_test_plan(executions: DataFrame) -> DataFrame:
    """One row per grid point with series, standard values and derived workload."""
    return plan_points(executions).select(*PLAN_COLUMNS)


def rejected_specs(executions: DataFrame) -> DataFrame:
    """Runs that cannot be planned, with the reason."""
    specs = run_specs(executions)
    reason = (F.when(~F.col("has_standard"), F.lit("missing_standard_axis"))
              .when(~F.col("rule_ok"), F.lit("unknown_stop_rule")))
    parsed = specs.select("run_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
    unparsed = (executions.join(specs.select("run_id"), "run_id", "left_anti")
                .select("run_id", F.lit("unparsable_spec").alias("reason")))
    return parsed.unionByName(unparsed)


def topic_names(executions: DataFrame) -> DataFrame:
    """Topic and depletion topic of each grid point."""
    specs = run_specs(executions).filter("has_throughput")
    pts = _grid_points(specs)
    head = F.concat(F.lit("test-id-"), F.col("seq").cast("string"),
                    F.lit("--throughput-series-id-"), F.col("series").cast("string"))
    parts = F.array_join(F.transform("values", lambda v: F.concat(
        v["key"], F.lit("-"), v["index"].cast("string"))), "--")
    return pts.select(
        "run_id", "seq",
        F.concat(head, F.lit("--"), parts).alias("topic_name"),
        F.concat(head, F.lit("--depletion")).alias("depletion_topic_name"),
    )


def depletion_workload(executions: DataFrame) -> DataFrame:
    """The unthrottled credit-depletion workload that precedes each planned test."""
    plan = plan_points(executions).filter("has_depletion")
    dur = F.floor(F.col("timeout_hours") * 3600).cast("bigint")
    return plan.select(
        "run_id", "seq",
        F.lit(-1).cast("bigint").alias("throughput_mb"),
        dur.alias("duration_sec"),
        F.lit(-1).cast("bigint").alias("producer_throughput"),
        F.lit(1).cast("bigint").alias("records_per_sec"),
        F.lit(UNBOUNDED_RECORDS).cast("bigint").alias("num_records_producer"),
        F.lit(UNBOUNDED_RECORDS).cast("bigint").alias("num_records_consumer"),
        "num_jobs", "upper_mb", "lower_mb",
    )


def assign_job_roles(executions: DataFrame) -> DataFrame:
    """One row per job of each planned test: producer or consumer, and its group."""
    plan = build_test_plan(executions)
    jobs = plan.filter("num_jobs > 0").select("run_id", "seq", "num_producers", "group_size",
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("num_jobs") - 1))
                       .alias("job_index"))
    is_prod = F.col("job_index") < F.col("num_producers")
    return jobs.select(
        "run_id", "seq", "job_index",
        F.when(is_prod, F.lit("producer")).otherwise(F.lit("consumer")).alias("role"),
        F.when(~is_prod, F.expr(_idiv("job_index - num_producers", "group_size"))).alias("consumer_group"),
    )


def flatten_params(executions: DataFrame) -> DataFrame:
    """Every parameter of each planned test as one flat text map."""
    plan = plan_points(executions)
    return plan.select("run_id", "seq", params_map(F.col("values")).alias("params"))


# Consumers per group in the local harness, which ignores the group size.
LOCAL_CONSUMERS_PER_GROUP = 6


def expand_local_grid(local_specs: DataFrame) -> DataFrame:
    """Local test list per flavor specification, in the local loop's order.

    Outermost first: throughput, consumer-group entry, producer count,
    property set; ``test_id`` counts from 1. The other axes take their first
    value only.
    """
    specs = with_axes(local_specs.select("flavor", "spec_json")).drop("spec_json")

    def ax(name: str) -> Column:
        return axis_by_name(F.col("axes"), name)

    t, g, p, c = (ax("cluster_throughput_mb_per_sec"), ax("consumer_groups"),
                  ax("num_producers"), ax("client_props"))
    sizes = specs.select(
        "flavor", "axes",
        t["raw"].alias("t_raw"), g["raw"].alias("g_raw"),
        p["raw"].alias("p_raw"), c["raw"].alias("c_raw"),
    ).select("*", (F.size("t_raw") * F.size("g_raw") * F.size("p_raw") * F.size("c_raw"))
             .cast("bigint").alias("total"))
    k = F.col("k")
    nc, np_, ng = F.size("c_raw"), F.size("p_raw"), F.size("g_raw")
    pts = sizes.filter(F.col("total") > 0).select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1)).alias("k"))

    def first(name: str) -> Column:
        return F.get(ax(name)["raw"], 0).try_cast("bigint")

    out = pts.select(
        "flavor",
        (k + 1).alias("test_id"),
        F.get("t_raw", (k / (nc * np_ * ng)).cast("int")).try_cast("bigint").alias("throughput_mb"),
        F.from_json(F.get("g_raw", ((k / (nc * np_)).cast("bigint") % ng).cast("int")),
                    "struct<num_groups:bigint,size:bigint>")["num_groups"].alias("num_groups"),
        F.get("p_raw", ((k / nc).cast("bigint") % np_).cast("int")).try_cast("bigint").alias("num_producers"),
        F.from_json(F.get("c_raw", (k % nc).cast("int")),
                    "struct<producer:string,consumer:string>")["producer"].alias("producer_props"),
        first("num_partitions").alias("num_partitions"),
        first("record_size_byte").alias("record_size_byte"),
        first("replication_factor").alias("replication_factor"),
        first("duration_sec").alias("duration_sec"),
    )
    return (out
            .withColumn("records_per_sec", F.expr(_idiv(f"throughput_mb * {MB}", "record_size_byte")))
            .withColumn("records_per_producer", F.expr("records_per_sec * duration_sec"))
            .withColumn("records_per_consumer", F.expr(_idiv("records_per_producer", "num_producers")))
            .withColumn("timeout_ms", F.expr("duration_sec * 1000 + 10000"))
            .withColumn("consumers_per_group", F.lit(LOCAL_CONSUMERS_PER_GROUP).cast("bigint")))
