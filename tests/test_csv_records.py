"""CSV record splitting and typing on small made-up files with awkward quoting."""

import csv
import datetime as dt
import random
from shoplake.sources.csv_files import read_records

T = dt.datetime(2024, 1, 1, 9, 0)


def test_tasks_share_a_large_file(spark, tmp_path):
    # Made-up records with line breaks, commas and quotes in many fields, and some long ones.
    rng = random.Random(8)
    bits = ["a", "b c", "\n", "\r\n", "\r", '"', ",", "é", "1", "x" * 60]
    rows = [["".join(rng.choices(bits, k=rng.randint(0, 6))) for _ in range(rng.randint(2, 5))] for _ in range(2_000)]
    rows[700][0] = "no quote here\n" * 400
    rows += [[str(i) for i in range(5_000)], ["last", "one"]]
    (tmp_path / "d").mkdir()
    with open(tmp_path / "d" / "raw_a.csv", "w", newline="", encoding="utf-8") as out:
        csv.writer(out).writerows(rows)
    (tmp_path / "d" / "raw_b.csv").write_text("x\n" + "y\n" * 3_000)
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = read_records(spark, str(tmp_path), [("d", "raw_a.csv"), ("d", "raw_b.csv")])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found.rdd.getNumPartitions() > 40
    got = found.orderBy("file_name", "rec_no").collect()
    assert [r.fields for r in got if r.file_name == "raw_a.csv"] == [[f or None for f in r] for r in rows]
    assert sum(r.fields == ["y"] for r in got) == 3_000
