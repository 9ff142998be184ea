"""Reference CSV loading and the run of every report."""

import os
import threading
import time

import pytest
from pyspark.sql.types import StructType

from tests.conftest import tables_dir
from tests.oracle import spark_rows
from tripwise import jobs
from tripwise.sources.reference import ReferenceFileError, load_reference_tables, read_reference_csv
from tripwise.sources.schemas import DIM_CITY, FACT_PASSENGER_SUMMARY, REFERENCE_TABLES
from tripwise.sources.tables import TableSchemaError, read_table


def _write_csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_columns_bind_by_header_name(spark, scratch):
    path = os.path.join(scratch, "s.csv")
    # Made-up rows for the test, with the columns in another order and CRLF endings.
    _write_csv(
        path,
        "total_passengers,city_id,month,repeat_passengers,new_passengers\r\n"
        "10,AB01,2024-01-01,4,6\r\n"
        "7,CD02,2024-02-01,,7\r\n",
    )
    rows = sorted(
        tuple(r) for r in read_reference_csv(spark, path, FACT_PASSENGER_SUMMARY).collect()
    )
    assert [(str(r[0]), r[1], r[2], r[3], r[4]) for r in rows] == [
        ("2024-01-01", "AB01", 6, 4, 10),
        ("2024-02-01", "CD02", 7, None, 7),
    ]


def test_missing_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "s.csv")
    _write_csv(path, "month,city_id,new_passengers,total_passengers\n2024-01-01,AB01,1,1\n")
    with pytest.raises(ReferenceFileError, match="repeat_passengers"):
        read_reference_csv(spark, path, FACT_PASSENGER_SUMMARY)


def test_files_with_columns_in_another_order_are_rejected(spark, scratch):
    folder = os.path.join(scratch, "s.csv")
    names = ["month", "city_id", "new_passengers", "repeat_passengers", "total_passengers"]
    _write_csv(f"{folder}/a.csv", ",".join(names) + "\n2024-01-01,AB01,1,2,3\n")
    names[2], names[4] = names[4], names[2]
    _write_csv(f"{folder}/b.csv", ",".join(names) + "\n2024-01-01,AB01,3,2,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_reference_csv(spark, folder, FACT_PASSENGER_SUMMARY).collect()


def test_undeclared_column_is_rejected(spark, scratch):
    path = os.path.join(scratch, "c.csv")
    _write_csv(path, "city_id,city_name,region\nAB01,Abbey,North\n")
    with pytest.raises(ReferenceFileError, match="region"):
        read_reference_csv(spark, path, DIM_CITY)


@pytest.mark.parametrize("kind,value", [("decimal(4,2)", "8.256"), ("date", "2024")])
def test_value_that_would_change_is_rejected(spark, scratch, kind, value):
    path = os.path.join(scratch, "v.csv")
    _write_csv(path, f"v,w\n{value},1\n")
    with pytest.raises(ReferenceFileError, match="fit their type"):
        read_reference_csv(spark, path, StructType.fromDDL(f"v {kind}, w int"))


def test_drifted_table_is_rejected(spark, scratch):
    spark.sql("select 'AB01' as city_id, 1 as city_name").write.parquet(f"{scratch}/dim_city.parquet")
    with pytest.raises(TableSchemaError, match="city_name"):
        read_table(spark, scratch, "dim_city")


def test_value_of_wrong_type_is_rejected(spark, scratch):
    path = os.path.join(scratch, "s.csv")
    _write_csv(
        path,
        "month,city_id,new_passengers,repeat_passengers,total_passengers\n"
        "2024-01-01,AB01,1,n/a,1\n",
    )
    with pytest.raises(ReferenceFileError, match="repeat_passengers"):
        read_reference_csv(spark, path, FACT_PASSENGER_SUMMARY).collect()


def test_reference_tables_round_trip(spark, scratch):
    src = tables_dir("odd")
    csv_dir = os.path.join(scratch, "csv")
    names = [n for n in REFERENCE_TABLES if n != "dim_date"]
    for name in names:
        df = read_table(spark, src, name)
        df.select(*reversed(df.columns)).coalesce(1).write.option("header", True).csv(
            f"{csv_dir}/{name}.csv"
        )
    out = os.path.join(scratch, "tables")
    counts = {r["table_name"]: r["rows"] for r in load_reference_tables(spark, csv_dir, out, names).collect()}
    for name in names:
        original = sorted(spark_rows(read_table(spark, src, name)), key=str)
        loaded = sorted(spark_rows(read_table(spark, out, name)), key=str)
        assert loaded == original, name
        assert counts[name] == len(original)


def test_snapshot_shares_table_reads(spark):
    d = tables_dir("sf0.001")
    with jobs.one_snapshot(spark, d) as tables:
        assert jobs._t(spark, d) is tables
    assert jobs._t(spark, d) is not tables
