"""Readers of whole-file JSON arrays and CSV tables, and the log inspector."""

from __future__ import annotations

import json

from eventboard import schemas
from eventboard.sources.logs import inspect_log
from eventboard.sources.tables import read_csv_table, read_json_array


def test_json_array_files(spark, tmp_path):
    codes = [{"disposition_code": "AA", "description": "Advised"}, {"disposition_code": "BB", "description": None}]
    (tmp_path / "codes.json").write_text(json.dumps(codes, indent=2))
    rows = read_json_array(spark, str(tmp_path / "codes.json"), schemas.RADIO_CODE_SCHEMA).collect()
    assert sorted(tuple(r) for r in rows) == [("AA", "Advised"), ("BB", None)]


def test_csv_with_quoted_commas_and_booleans(spark, tmp_path):
    text = ("stop_id,direction_id,stop_name,station_name,station_descriptive_name,station_id,order,red,blue,green\n"
            '30001,E,"Harbor, East (Inbound)","Harbor, East","Harbor, East (Red Line)",40001,3,TRUE,false,FALSE\n'
            "30002,W,O'Del St,O'Del St,O'Del St (Blue Line),40002,,false,true,false\n")
    (tmp_path / "stops.csv").write_text(text)
    rows = {r["stop_id"]: r for r in read_csv_table(spark, str(tmp_path / "stops.csv"), schemas.STOPS_SCHEMA).collect()}
    assert rows[30001]["station_name"] == "Harbor, East" and rows[30001]["red"] is True
    assert rows[30002]["order"] is None and rows[30002]["blue"] is True


def test_inspect_prints_untruncated(spark, capsys):
    long = "x" * 300
    df = spark.createDataFrame([("t", 0, 0, None, None, long)], schemas.LOG_SCHEMA)
    inspect_log(df)
    assert long in capsys.readouterr().out
