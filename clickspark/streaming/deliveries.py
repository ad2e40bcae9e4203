"""Stage CSV files continuously as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clickspark.sources.delivered_files import scan_text, skipped_files
from clickspark.sources.staging import StagingArea
from clickspark.streaming.inbox import create_rate_limited_reader
from clickspark.streaming.sinks import for_each_batch


def stage_new_files(
    input_dir: str, staging: StagingArea, checkpoint: str
) -> DataStreamWriter:
    """Load each new file under ``input_dir`` using its own header, exactly once across restarts.

    Spark checkpoints the files in each micro-batch, and a replayed batch overwrites its own
    records and rejected lines. Skipped hidden files are reported on every start.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging.load(batch_df, input_dir, batch_id)

    skipped_files(staging.spark, input_dir)
    return for_each_batch(
        scan_text(create_rate_limited_reader(staging.spark), input_dir),
        load_batch,
        checkpoint,
    )
