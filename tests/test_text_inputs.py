"""Jobs that start from text files: column order, unreadable lines and what they leave behind.  All lines are made up."""

from __future__ import annotations

import glob
import random
import re

from pyspark.sql import functions as F

from quarry.plans import flights, homes
from quarry.sources import read_csv_by_header


def test_csv_columns_are_found_by_name(spark, tmp_path):
    schema = spark.createDataFrame([], "id long, name string, at timestamp, n int").schema
    good = ["id,name,at,n", '1, "x" ,2025-01-02T03:04:05.678901Z,7', "2,,,", '3,"a,b",2025-01-01T00:00:00+02:00,-1', "id,name,at,n"]
    broken = ["4,x,yesterday,1", "5,x,,1.5", ",x,,1", "6,x", "7,x,,1,1"]
    (tmp_path / "a.csv").write_text("\n".join([*good, *broken]) + "\n")
    (tmp_path / "b.csv").write_text("n,more,at,id,name\n8,?,,9, ACF \n")
    (tmp_path / "c.csv").write_text("10,no header,,1\n")
    rows = read_csv_by_header(spark, str(tmp_path), schema, key="id")
    read = rows.where("line IS NULL").select("id", "name", F.expr("unix_micros(at)"), "n").collect()
    assert sorted(map(tuple, read)) == [
        (1, ' "x" ', 1735787045678901, 7), (2, None, None, None), (3, "a,b", 1735682400000000, -1), (9, " ACF ", None, 8),
    ]
    aside = rows.where("line IS NOT NULL")
    assert sorted(r.line for r in aside.collect()) == sorted([*broken, "10,no header,,1"])
    assert aside.where("id IS NOT NULL OR name IS NOT NULL OR n IS NOT NULL").isEmpty()


def test_flights_load_from_csv(spark, sf0001, tmp_path):
    table = spark.read.parquet(f"{sf0001}/flight_rows.parquet")
    columns = table.columns
    random.Random(2).shuffle(columns)
    text = table.select(*columns).write.options(header=True, emptyValue="", timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    text.csv(str(tmp_path / "feed"))
    (tmp_path / "feed" / "late.csv").write_text(",".join(columns) + "\nhalf a li\n")
    got = flights.load_flight_csv(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    want = table.distinct().replace("", None)
    assert got.dtypes == want.dtypes
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert [r.value for r in spark.read.text(str(tmp_path / "out" / "quarantine")).collect()] == ["half a li"]


def test_neighbourhoods_from_lines(spark, tmp_path):
    rng = random.Random(5)
    centres = [[1000.0 if j % 4 == k else 10.0 for j in range(16)] for k in range(4)]
    good = [",".join(str(c * rng.uniform(0.95, 1.05)) for c in centre) for centre in centres for _ in range(40)]
    bad = ["", "1,2", ",".join(["1"] * 17), ",".join(["1"] * 15 + [""]), ",".join(["1"] * 15 + ["NaN"]), ",".join(["x"] * 16)]
    (tmp_path / "lines.txt").write_text("\n".join(good + good[:3] + bad) + "\n")
    out = str(tmp_path / "out")
    found = homes.neighbourhoods_from_text(spark, str(tmp_path / "lines.txt"), out).collect()
    assert sorted(r.homes for r in found) == [40, 40, 40, 43]
    assert sorted(round(max(r.centre) / 1000, 1) for r in found) == [1.0] * 4
    total = spark.read.parquet(f"{out}/cost").first()
    assert total.homes == 163 and abs(total.total_cost - sum(r.cost for r in found)) < 1e-6 * total.total_cost
    assert sorted(r.value for r in spark.read.text(f"{out}/quarantine").collect()) == sorted(bad)
    pmml = "".join(open(p).read() for p in glob.glob(f"{out}/pmml/part-*"))
    assert len(re.findall("<Cluster ", pmml)) == 4
