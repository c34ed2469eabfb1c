"""Source readers: CSV round trip, declared schemas, ingest modes."""

import pytest

from starmart.sources.tables import ingest_tables, read_table


def test_csv_round_trip_matches_parquet(spark, odd_dir, tmp_path):
    for name in ("sale", "agent"):
        df = read_table(spark, odd_dir, name)
        (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / f"{name}.csv")))
        back = read_table(spark, str(tmp_path), name, fmt="csv")
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "contract_id long, other string").write.parquet(str(tmp_path / "contract.parquet"))
    with pytest.raises(ValueError, match="contract_terms"):
        read_table(spark, str(tmp_path), "contract")


def test_ingest_modes(spark, odd_dir, tmp_path):
    df = read_table(spark, odd_dir, "contract")
    df.write.option("header", True).csv(str(tmp_path / "contract.csv"))
    got = ingest_tables(spark, "csv", csv_dir=str(tmp_path), names=["contract"])
    assert got["contract"].count() == df.distinct().count()
    with pytest.raises(ValueError):
        ingest_tables(spark, "db", names=["contract"])
    with pytest.raises(ValueError):
        ingest_tables(spark, "ftp", names=["contract"])
