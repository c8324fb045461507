import os
import random
import tempfile

import pytest
from tripmart.schemas import RAW_COLUMNS
from tripmart.session import session_settings
from tripmart.sources.landing_files import read_landing_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_landing_csv_keeps_text_and_rejects_reordered_headers(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    good = _write(
        folder,
        "trips_1.csv",
        "region,origin_coord,destination_coord,datetime,datasource\n"
        "007 ,POINT (1.50 2),POINT (3 4),2024-03-05 07:08:09,app\n"
        "NA,POINT (1 2),POINT (3 4),2024-03-05 07:08:09,\n",
    )
    rows = read_landing_csv(spark, good).collect()
    assert [r.region for r in rows] == ["007 ", "NA"]
    assert rows[0].origin_coord == "POINT (1.50 2)"
    assert rows[0].source_file.endswith("trips_1.csv") and rows[0].landed_at is not None
    bad = _write(
        folder,
        "trips_2.csv",
        "origin_coord,region,destination_coord,datetime,datasource\nPOINT (1 2),Lisbon,POINT (3 4),2024-03-05 07:08:09,app\n",
    )
    with pytest.raises(Exception):
        read_landing_csv(spark, bad).collect()


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path):
    rng, lines, expected = random.Random(4), [",".join(RAW_COLUMNS)], []
    for n in range(3000):
        # Values made up for the test: quotes, commas and line breaks that look like records of their own.
        values = [f"r{n}", rng.choice(["x", "", 'a "b" c', "é,\n"]), "\n".join(["p,q,r,s,t"] * rng.randrange(4)), "t", '\n"\n"']
        quoted = ['"' + v.replace('"', '""') + '"' if set(v) & set('",\n') or rng.random() < 0.1 else v for v in values]
        expected.append(tuple(None if q == "" else v for v, q in zip(values, quoted, strict=True)))
        lines += [",".join(quoted), *[""] * (n % 50 == 0), *["short,line"] * (n % 100 == 0)]
    expected.append(("long", "\n" * 20_000, "c", "d", "e"))
    lines.append('long,"' + "\n" * 20_000 + '",c,d,e')
    for name, end in (("lf", "\n"), ("none", "")):
        (tmp_path / f"{name}.csv").write_text("\ufeff" + "\n".join(lines) + end, encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4001", "spark.sql.files.openCostInBytes": "1"}):
        rows = read_landing_csv(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() > 50
        found = rows.collect()
    for name in ("lf", "none"):
        of_file = [r for r in found if r.source_file.endswith(f"{name}.csv")]
        assert sorted(map(str, (tuple(r)[:5] for r in of_file if r.malformed is None))) == sorted(map(str, expected))
        assert [r.malformed for r in of_file if r.malformed is not None] == ["short,line"] * 30
