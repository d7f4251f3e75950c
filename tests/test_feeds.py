"""Raw text feeds: every field arrives as it was or is logged."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock.sources import feeds

LINES = '''driverRef,driverId,number,code,forename,surname,dob,nationality,url,extra
"a,b",1,7,"","He said ""hi""","two
lines",1990-05-07,\\N,"\\N", x
é ,2,P7,,\\,\\\\N,07/05/1990,"",u,
c,x3,\\N,\\N," ",n,1990-05-08,n,u,
'''


def test_fields_load_as_written_or_are_logged(spark, tmp_path):
    (tmp_path / "drivers.csv").write_text(LINES, encoding="utf-8")
    log = feeds.load_feeds(spark, str(tmp_path), str(tmp_path / "out"), ("drivers",))
    assert sorted(map(tuple, log.collect()), key=str) == [
        ("drivers", 2, "dob", "07/05/1990"), ("drivers", 2, "number", "P7"), ("drivers", None, "driverId", "x3")]
    rows = {r[1]: r[:9] for r in spark.read.parquet(str(tmp_path / "out" / "drivers")).collect()}
    assert rows == {
        "a,b": (1, "a,b", 7, "", 'He said "hi"', "two\nlines", dt.date(1990, 5, 7), None, None),
        "é ": (2, "é ", None, "", "\\", "\\\\N", None, "", "u"),
        "c": (None, "c", None, None, " ", "n", dt.date(1990, 5, 8), "n", "u"),
    }


def test_a_missing_column_stops_the_load_before_any_write(spark, tmp_path):
    (tmp_path / "drivers.csv").write_text(LINES, encoding="utf-8")
    (tmp_path / "finish_status.csv").write_text("statusId,state\n1,Finished\n")
    with pytest.raises(feeds.HeaderError, match="finish_status: the header lacks status"):
        feeds.load_feeds(spark, str(tmp_path), str(tmp_path / "out"), ("drivers", "finish_status"))
    assert not (tmp_path / "out").exists()
