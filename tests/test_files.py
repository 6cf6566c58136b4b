import math

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from dailybars.errors import MissingSourceError, UnsupportedFormatError
from dailybars.sources.files import list_files, read_files, write_files
from tests import made_up
from tests.compare import rows, snapshot


def test_prefixes_are_matched_literally(spark, tmp_path):
    keys = ["a/1.csv", "a/b/2.csv", "ab.csv", "A/3.csv", "[a]*, b+%41/4.csv"]
    folder = made_up.write_files(
        tmp_path / "odd {root} 100%", dict.fromkeys(keys, ["ü"])
    )
    assert rows(
        list_files(spark, folder, ["a", "a/", "a/b/2", "[a]*,", "*", "z/"])
    ) == [
        ("[a]*,", "[a]*, b+%41/4.csv", 3),
        ("a", "a/1.csv", 3),
        ("a", "a/b/2.csv", 3),
        ("a", "ab.csv", 3),
        ("a/", "a/1.csv", 3),
        ("a/", "a/b/2.csv", 3),
        ("a/b/2", "a/b/2.csv", 3),
    ]
    assert list_files(spark, f"file://{folder}/", [""]).count() == len(keys)
    assert list_files(spark, folder, ["z"]).isEmpty()


def test_csv_files_are_unioned_by_name_with_pandas_style_type_inference(
    spark, tmp_path
):
    files = {
        "one.csv": [
            "name,count,time,price,gap",
            " a,1,12:00,-inf,3",
            "NA,2,13:00,1e2,4",
        ],
        "sub/two.csv": ["count,name,price,blank", '3,"b,""c""",7,'],
    }
    df = read_files(spark, made_up.write_files(tmp_path, files), "csv")
    assert dict(df.dtypes) == {
        "name": "string",
        "count": "bigint",
        "time": "string",
        "price": "double",
        "gap": "double",
        "blank": "string",
    }
    assert rows(df, "count", "name", "time", "price", "gap") == [
        (1, " a", "12:00", -math.inf, 3.0),
        (2, None, "13:00", 100.0, 4.0),
        (3, 'b,"c"', None, 7.0, None),
    ]


def test_large_csv_without_multiline_values_is_split_into_partitions(
    spark, tmp_path, settings
):
    lines = ["number,text", *(f'{number},"a,""b"""' for number in range(1000))]
    with settings({"spark.sql.files.maxPartitionBytes": "1k"}):
        df = read_files(
            spark, made_up.write_files(tmp_path, {"large.csv": lines}), "csv"
        )
        assert df.select(spark_partition_id()).distinct().count() > 8
        assert rows(df) == [(number, 'a,"b"') for number in range(1000)]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_write_overwrites_unless_dataframe_is_empty(spark, tmp_path, file_format):
    path = str(tmp_path / "table")
    df = spark.range(4).withColumn("text", lit(' a,"b"\nc '))
    assert write_files(df.where("id > 0"), path, file_format)
    assert write_files(
        read_files(spark, path, file_format).where("id < 3"), path, file_format
    )
    assert not write_files(df.limit(0), path, file_format)
    assert rows(read_files(spark, path, file_format)) == rows(df.where("id IN (1, 2)"))


def test_failed_write_preserves_existing_files(spark, tmp_path):
    write_files(spark.range(3), str(tmp_path / "table"), "parquet")
    before = snapshot(tmp_path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_files(
            spark.range(3).select(1 / (col("id") - 2)),
            str(tmp_path / "table"),
            "parquet",
        )
    assert snapshot(tmp_path) == before


def test_unsupported_format_is_rejected_except_for_empty_writes(spark, tmp_path):
    assert not write_files(spark.range(0), str(tmp_path / "table"), "orc")
    with pytest.raises(UnsupportedFormatError):
        write_files(spark.range(1), str(tmp_path / "table"), "orc")
    with pytest.raises(UnsupportedFormatError):
        read_files(spark, str(tmp_path), "CSV")
    assert not list(tmp_path.iterdir())


def test_listing_missing_folder_raises(spark, tmp_path):
    with pytest.raises(MissingSourceError):
        list_files(spark, str(tmp_path / "absent"), ["a"])


def test_listing_includes_hidden_and_empty_files_but_excludes_markers(spark, tmp_path):
    files = {
        "d/a.csv": ["x"],
        "d/_late/b.csv": ["x"],
        "d/.c.csv": ["x"],
        "d/none.csv": [],
    }
    markers = {"d/_SUCCESS": [], "d/.gone.csv.crc": ["x"]}
    listing_df = list_files(
        spark, made_up.write_files(tmp_path, files | markers), ["d"]
    )
    assert rows(listing_df) == sorted(
        ("d", key, 2 * len(lines)) for key, lines in files.items()
    )


def test_duplicate_column_names_get_numeric_suffixes(spark, tmp_path):
    folder = made_up.write_files(tmp_path, {"a.csv": ["a,a,a.1,A", "1,2,3,4"]})
    (row,) = read_files(spark, folder, "csv").collect()
    assert row.asDict() == {"a": 1, "a.2": 2, "a.1": 3, "A.3": 4}
