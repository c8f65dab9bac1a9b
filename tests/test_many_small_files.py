"""Test that small CSV files do not each require a rename or a task. All data is synthetic."""

from tickertone.session import task_count, temporary_setting
from tickertone.sources import downloads


def test_scan_packs_small_files_into_fewer_partitions(spark, tmp_path):
    num_files = 20 * task_count(spark)
    for i in range(num_files):
        (tmp_path / f"{i}.csv").write_text(f"value\n{i}\n")
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        files_df = downloads.scan_files_by_suffix(spark, str(tmp_path), ".csv")
        assert files_df.rdd.getNumPartitions() < num_files / 3
        assert len({file.content for file in files_df.collect()}) == num_files
