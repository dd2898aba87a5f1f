import os

import pytest
from pyspark.sql import types as T

from pitwall.sources.csv_files import read_csv_files

SCHEMA = T.StructType([T.StructField("code", T.StringType()), T.StructField("points", T.IntegerType()),
                       T.StructField("line", T.DoubleType()), T.StructField("note", T.StringType())])


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)


def test_columns_go_by_name_and_texts_stay_as_they_are(spark, scratch):
    write(scratch, "a.csv", 'code,points,line,note\n007,3,-1.5,"a, ""b""\nc"\n008,,NaN,\n008,,NaN,\n')
    write(scratch, "raw/b.csv", ' note , other,line ,points,code\n"  Zoë ",x,40,12,"010"\n')
    rows = read_csv_files(spark, scratch, ["a.csv", "b.csv"], SCHEMA).collect()
    assert sorted(map(tuple, rows)) == [("007", 3, -1.5, 'a, "b"\nc'), ("008", None, None, None), ("008", None, None, None),
                                        ("010", 12, 40.0, "  Zoë ")]


def test_a_missing_file_or_column_is_an_error(spark, scratch):
    write(scratch, "a.csv", "code,points\n1,2\n")
    with pytest.raises(FileNotFoundError):
        read_csv_files(spark, scratch, ["b.csv"], SCHEMA)
    with pytest.raises(ValueError, match="line, note"):
        read_csv_files(spark, scratch, ["a.csv"], SCHEMA)
