"""Tests for the on-disk size of compressed tables."""

from pathlib import Path

from lendwright.sources.tables import Table
from tests.support import assert_same_rows


def test_ids_compress_better_than_with_default_codec(spark, tmp_path):
    def get_parquet_size(directory: Path) -> int:
        return sum(file.stat().st_size for file in directory.glob("*.parquet"))

    loans_df = spark.range(20_000, numPartitions=1).selectExpr(
        "'CUS_0x' || hex(hash(id)) || '_2023_01_01' as loan_id"
    )
    table = Table(spark, str(tmp_path / "loans"), {"loan_id": "string"})
    table.replace(loans_df)
    loans_df.write.parquet(str(tmp_path / "plain"))
    assert_same_rows(table.read(), loans_df)
    assert get_parquet_size(tmp_path / "loans") < 0.7 * get_parquet_size(
        tmp_path / "plain"
    )
