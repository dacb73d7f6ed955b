"""Streams keep every row, and shares and images are judged exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.plans.audit import image_object
from cartwheel.schema import TABLES
from cartwheel.streaming import jobs as streams


def _run(spark, folder, table, batches, start):
    """Land the batches one by one, missing columns as nulls, and run the stream after each."""
    schema = TABLES[table]
    for batch in batches:
        value = lambda f: F.col(f.name) if f.name in batch.columns else F.lit(None)
        batch.select(*[value(f).cast(f.dataType).alias(f.name) for f in schema]).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in")
        start(stream, f"{folder}/out", f"{folder}/state").awaitTermination()


def test_order_lines_in_many_chunks_are_all_counted_once(spark, tmp_path):
    lines = spark.range(200_000).select(
        F.col("id").alias("order_item_id"),
        (F.col("id") % 997).alias("order_id"),
        F.lit(1).alias("quantity"),
        F.lit(2).alias("unit_price"),
        F.lit(0).alias("discount"),
    )
    again = lines.where("order_item_id >= 199000")
    _run(spark, str(tmp_path), "order_items", [lines.repartition(8), again], streams.order_totals_stream)
    total = streams.read_order_totals(spark, str(tmp_path / "out")).agg(F.sum("line_count"), F.sum("line_total")).first()
    assert tuple(total) == (200_000, 400_000)


def test_audit_records_far_back_in_time_are_counted(spark, tmp_path):
    def records(first, day):
        return spark.range(first, first + 10).select(
            F.col("id").alias("audit_id"),
            F.lit("orders").alias("table_name"),
            F.lit("SELECT").alias("operation"),
            F.lit(f"{day} 00:00:00").alias("timestamp"),
        )

    batches = [records(0, "2024-06-01"), records(10, "2024-12-01"), records(20, "2024-04-02")]
    _run(spark, str(tmp_path), "audit_log", batches, streams.audit_counts_stream)
    assert streams.read_audit_counts(spark, str(tmp_path / "out")).first().records == 30


def test_images_with_anything_after_the_object_are_invalid(spark):
    # Made up: deliberately broken audit images.
    broken = ['{"id":2} trailing', '{"id":3}}', '{"id":4},{"id":5}', "{}],[{}", '{},"b":1},{"a":{}', "[1]", '{"id":', None]
    broken.append('{"a":1,"a":2}')
    good = ['{"id":1}', ' {"id": 1, "b": {"c": [1, 2]}} \n', "{}"]
    rows = spark.createDataFrame([(x,) for x in broken + good], "image string")
    parsed = [r[0] for r in rows.select(F.to_json(image_object(F.col("image")))).collect()]
    assert parsed == [None] * len(broken) + ['{"id":1}', '{"b":{"c":[1,2]},"id":1}', "{}"]
