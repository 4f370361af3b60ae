"""Name codecs: stack names, topic keys, size ranks."""

from pyspark.sql import functions as F

from sweepstats.functions.names import cluster_fields, size_rank, stack_name_from_arn, topic_key
from sweepstats.operators import runs
from sweepstats.sources.tables import Tables


def test_stack_name_decodes_cluster_properties(spark):
    df = spark.createDataFrame([("m5large-perf-test--3-m5large-5334-f-280",),
                                ("birchwave-prov--6-m5xlarge-2000-f-351-250",),
                                ("shared-bench",)], "s string")
    out = {r["s"]: r for r in df.select("s", *cluster_fields("s")).collect()}
    a = out["m5large-perf-test--3-m5large-5334-f-280"]
    assert (a.cluster_id, a.num_brokers, a.broker_type, a.broker_storage,
            a.in_cluster_encryption, a.kafka_version, a.provisioned_throughput) == \
        ("m5large-perf-test", 3, "m5large", 5334, "f", "280", 0)
    assert out["birchwave-prov--6-m5xlarge-2000-f-351-250"].provisioned_throughput == 250
    assert out["birchwave-prov--6-m5xlarge-2000-f-351-250"].cluster_id == "birchwave-prov"
    bare = out["shared-bench"]
    assert bare.cluster_name is None and bare.num_brokers is None


def test_stack_name_from_execution_id(spark):
    df = spark.createDataFrame(
        [("arn:x:states:z:1:execution:fx--3-m5large-1000-f-280-main:abc",), (None,)], "a string")
    got = [r[0] for r in df.select(stack_name_from_arn("a")).collect()]
    assert got == ["fx--3-m5large-1000-f-280", None]


def test_size_rank(spark):
    df = spark.createDataFrame([("m5large",), ("m5xlarge",), ("m52xlarge",), ("m512xlarge",),
                                ("m7glarge",), ("M5large",), (None,)], "t string")
    got = [r[0] for r in df.select(size_rank("t")).collect()]
    assert got == [0, 1, 2, 12, None, None, None]


def test_topic_key(spark):
    df = spark.createDataFrame([("cluster_throughput_mb_per_sec",), ("record_size_byte",),
                                ("my axis ü",)], "a string")
    got = [r[0] for r in df.select(topic_key("a")).collect()]
    assert got == ["cluster-through", "record-size-byt", "my-axis--"]


def test_cluster_keys_decode_back(spark, sf001):
    """Building a stack name from the inventory and decoding it gives the inventory back."""
    t = Tables(spark, sf001)
    keys = runs.cluster_keys(t.clusters)
    dec = keys.select("prefix", "stack_name", *cluster_fields("stack_name"))
    inv = t.clusters.filter(F.col("brokers_per_zone").isNotNull())
    joined = dec.join(inv, "prefix").collect()
    assert joined
    for r in joined:
        assert r.cluster_id + "--" == r.prefix
        assert r.num_brokers == r.brokers_per_zone * max(r.num_subnets or 3, 3)
        assert r.broker_type == r.instance_type.replace(".", "")
        assert r.in_cluster_encryption == ("t" if r.encrypted else "f")
    existing = keys.join(t.clusters.filter(F.col("brokers_per_zone").isNull()), "prefix").collect()
    assert all(r.stack_name == r.prefix for r in existing)
