"""Replay historical data in arrival order to simulate a live job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tillhouse.sources.folders import create_scratch_folder
from tillhouse.streaming.runner import Mode, Runner


def replay_with_watermark(
    history_df: DataFrame, batch_count: int, start_job: Callable[[Runner, str], None]
) -> Runner:
    """Replay rows in roughly equal batches ordered by ``seq``, applying the job's own watermark delay.

    ``start_job`` receives a runner and the path of the table that batches are appended to. The job is stopped and
    resumed between batches and drained after the last one. The returned runner holds the late row count.
    """
    spark = history_df.sparkSession
    percentiles = [i / batch_count for i in range(1, batch_count)]
    boundaries = (
        history_df.agg(percentile_approx("seq", percentiles)).first()[0]
        if percentiles
        else None
    )
    batch_id_col = sum(
        ((col("seq") > boundary).cast("int") for boundary in boundaries or ()), lit(0)
    )

    scratch_dir = create_scratch_folder(spark)
    staging_dir = scratch_dir / "waiting"
    source_dir = (scratch_dir / "delivered").make_folder()
    history_df.withColumn("delivery", batch_id_col).write.partitionBy(
        "delivery"
    ).parquet(staging_dir.path)

    runner = Runner.scratch(spark, Mode.CATCH_UP)
    for batch_id in range(batch_count):
        partition_name = f"delivery={batch_id}"
        if (staging_dir / partition_name).exists():
            (staging_dir / partition_name).move_to(source_dir / partition_name)
        if batch_id == batch_count - 1:
            runner.mode = Mode.DRAIN
        start_job(runner, source_dir.path)
    return runner
