"""Typing of landed JSON lines: accepted forms and rejected lines."""

import datetime as dt

from adresponse.sources.landing import type_landed_lines

# Landed lines made up for the test, covering each accepted and rejected form.
LINES = [
    ('{"impression_id":1,"ts":"2026-10-05T14:00:00.5Z","appOrSite":"app","bidfloor":"1.25",'
     '"size":["300","250"],"type":2,"label":true,"ext":{"a":1}}', True),
    ('{"impression_id":"2","ts":"2026-10-05T14:00:00+00:00","size":[320,null],"type":"CLICK"}', True),
    ('{"impression_id":3,"ts":"2026-10-05 14:00:00","city":"Z\\u00fcrich","network":null}', True),
    ('{"impression_id":4,"ts":"2026-10-05T14:00:00+02:00"}', False),
    ('{"impression_id":5,"ts":"2026-10-05T14:00:00Z","bidfloor":"n/a"}', False),
    ('{"impression_id":6,"ts":"2026-10-05T14:00:00Z","label":"true"}', False),
    ('{"impression_id":7,"ts":"2026-10-05T14:00:00Z","os":5}', False),
    ('{"impression_id":8,"ts":"2026-10-05T14:00:00Z","type":1.5}', False),
    ('{"impression_id":99999999999999999999,"ts":"2026-10-05T14:00:00Z"}', False),
    ('{"ts":"2026-10-05T14:00:00Z"}', False),
    ('{"impression_id":9,"ts":"2026-10-05T14:0', False),
    ('{"impression_id":10,"ts":"2026-10-05T14:00:00Z"} trailing', False),
    ('{"impression_id":11,"ts":"2026-10-05T14:00:00Z"},{}', False),
    ('{"impression_id":1.0,"ts":"2026-10-05T14:00:00Z"}', False),
    ('{"impression_id":12,"ts":"2026-10-05T14:00:00Z","type":2.0}', False),
    ('{"impression_id":13,"ts":"2026-10-05T14:00:00Z","ext":{"a":1,"a":2}}', True),
    ("", False), ("null", False), ("[]", False), ("{}", False), ("\x00", False),
]


def test_landed_line_typing(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(LINES)],
                               "file_name string, line_no int, line string")
    out = {r.line_no: r for r in type_landed_lines(df).collect()}
    for i, (_, valid) in enumerate(LINES):
        assert (len(out[i + 1].reasons) == 0) == valid, (i, out[i + 1].reasons)
    first = out[1]
    assert first.impression_id == 1 and first.bidfloor == 1.25 and first.size == [300, 250]
    assert first.type == "2" and first.label is True
    assert first.ts == dt.datetime(2026, 10, 5, 14, 0, 0, 500000)
    assert out[2].impression_id == 2 and out[2].size == [320, None] and out[2].type == "CLICK"
    assert out[3].city == "Zürich" and out[3].network is None
