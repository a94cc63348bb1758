"""Tests that each task writes its output file atomically."""

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm.files import SUCCESS_MARKER, list_files, write_partitions


def test_failed_task_leaves_no_visible_output(spark, tmp_path):
    def failing_writer(batches, output):
        output.write(b"half")
        output.flush()
        raise OSError("simulated failure")

    with pytest.raises(PySparkException, match="simulated failure"):
        write_partitions(
            spark.range(0, 4, numPartitions=1), str(tmp_path), ".bin", failing_writer
        )
    assert list_files(spark, str(tmp_path), "*").count() == 0
    assert not (tmp_path / SUCCESS_MARKER).exists()
