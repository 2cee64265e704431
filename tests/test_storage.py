"""Tests for Parquet compression when writing tables."""

from cofferlake.sources import storage


def test_hex_tokens_compress_to_near_their_16_byte_binary_size(spark, tmp_path):
    storage.write_table(
        spark.range(50_000).selectExpr("md5(string(id)) AS token"),
        str(tmp_path / "tokens"),
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 20 * 50_000
    )


def test_write_table_respects_session_compression_codec(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    storage.write_table(session.range(1, numPartitions=1), str(tmp_path / "ids"))
    assert [path.suffixes[-2] for path in tmp_path.rglob("*.parquet")] == [".snappy"]
