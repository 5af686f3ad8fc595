"""Raw files with damaged lines, and files of unknown schema."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql.types import StructType

from quarry.sources import lines


def _file(*rows):
    path = os.path.join(tempfile.mkdtemp(prefix="lines-"), "file.txt")
    with open(path, "w", newline="") as file:
        file.write("\n".join(rows) + "\n")
    return path


def test_a_damaged_line_leaves_its_neighbours_alone(spark):
    # Made up: quotes that never close, missing and spare fields around good lines.
    path = _file("a,b,n", '1,"x, ""y"" ",3', '2,"open,4', "only", "", '5,é,x', "6,7,8,9", '" ",\\,12\r')
    table = lines.land_csv(spark, path, StructType.fromDDL("b string, a string, n int, missing string"))
    found = sorted((tuple(r)[:5] for r in table.collect()), key=repr)
    good = [('x, "y" ', "1", 3, None, None), ("é", "5", None, None, None), ("\\", " ", 12, None, None)]
    damaged = [(None, None, None, None, line) for line in ('2,"open,4', "only", "6,7,8,9")]
    assert found == sorted(good + damaged, key=repr)
    report = lines.landing_report("f", table, StructType.fromDDL("b string, a string, n int, missing string")).first()
    assert tuple(report) == ("f", 6, 3, 3 + 2 + 2)
    assert lines.land_csv(spark, _file(""), StructType.fromDDL("a int")).count() == 0


def test_only_json_objects_are_records(spark):
    rows = [{"a": "x", "m": {"k": "1"}, "l": []}, {"a": " ", "s": {"b": None}}, {"a": None}]
    path = _file(*map(json.dumps, rows), "[1]", '{"a": ', "7", '{"a": "x"} y', "null")
    schema = StructType.fromDDL("a string, m map<string,string>, l array<string>, s struct<b: string>")
    table = lines.land_json(spark, path, schema)
    assert {r["_corrupt_record"] for r in table.collect()} == {None, "[1]", '{"a": ', "7", '{"a": "x"} y', "null"}
    assert tuple(lines.landing_report("f", table, schema).first()) == ("f", 8, 5, 4)


def test_every_value_counts_towards_the_type(spark):
    body = [f"{i}\t{i}.5\t2024-01-0{i % 9 + 1}\t{i}\t\t9223372036854775807\t1" for i in range(1, 500)]
    path = _file("i\tn\tt\tlate\tnone\tbig\tmixed", *body, " 7 \t1e-3\t2024-02-29 10:00:00\tx\t \t9223372036854775808\t2024-01-01")
    found = [tuple(r)[1:] for r in lines.inferred_schema(spark, path, "\t", quote=None).orderBy("position").collect()]
    assert found == [("i", "integer", 500, 0), ("n", "number", 500, 0), ("t", "timestamp", 500, 0), ("late", "text", 500, 0),
                     ("none", "text", 500, 500), ("big", "number", 500, 0), ("mixed", "text", 500, 0)]
    table = lines.read_delimited(spark, path, "\t", quote=None)
    last = table.where("late = 'x'").first()
    assert last["i"] == 7 and last["n"] == 0.001 and last["t"] == dt.datetime(2024, 2, 29, 10)


def test_files_without_header_or_with_odd_values(spark):
    path = _file('1,"a,b",NaN,2024-13-01', '-2,,-inf,2024-01-01', "+3,x,.5,2024-01-01")
    found = [tuple(r)[1:3] for r in lines.inferred_schema(spark, path, header=False).orderBy("position").collect()]
    assert found == [(None, "integer"), (None, "text"), (None, "number"), (None, "text")]
    assert lines.read_delimited(spark, path, header=False).columns == ["_c0", "_c1", "_c2", "_c3", "_corrupt_record"]
