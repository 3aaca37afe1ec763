"""Test the number of tasks used to read landed files."""

from rimeway.session import OBSERVATION_DEFAULTS, get_shuffle_partitions
from rimeway.sources.landing import OBSERVATIONS, Landing


def test_small_split_size_does_not_over_partition_small_files(
    spark, tmp_path, configure
):
    configure(OBSERVATION_DEFAULTS)
    observations_dir = tmp_path / OBSERVATIONS.name
    observations_dir.mkdir()
    # Synthetic responses; the first is a zero-byte file.
    for file_id in range(641):
        (observations_dir / f"{file_id}_200_WX1.json").write_text(
            '{"data": []}' if file_id else ""
        )
    files_df = Landing(spark, tmp_path).read(OBSERVATIONS)
    rows = files_df.selectExpr(
        "file_id", "content", "spark_partition_id() as task"
    ).collect()
    assert sorted(row.file_id for row in rows) == list(range(641))
    assert len({row.task for row in rows if row.content}) == get_shuffle_partitions(
        spark
    )
