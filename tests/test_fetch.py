"""The fetch job with a stand-in transport: one call per valid request, bodies landed."""

import json

from meteospark.operators import requests as rq
from meteospark.sources.fetch import fetch_payloads
from meteospark.sources.payloads import parse_payloads
from tests.fixtures import request_row, requests_df


def test_one_call_per_valid_request(spark):
    reqs = requests_df(spark, [request_row(request_id=1), request_row(request_id=2),
                               request_row(request_id=3, wind="kmh")])

    def transport(params):
        # A made-up answer echoing the parameters; not a real service response.
        if params["start_date"] != "2025-07-01":
            return 400, json.dumps({"error": True})
        return 200, json.dumps({"echo": params})

    rows = fetch_payloads(rq.build_request_params(reqs), transport, parallelism=2).collect()
    assert sorted(r["request_id"] for r in rows) == [1, 2]
    for r in rows:
        assert r["http_status"] == 200
        assert json.loads(r["body"])["echo"]["end_date"] == "2025-07-06"
    landed = spark.createDataFrame(rows)
    statuses = {r["status"] for r in parse_payloads(landed).collect()}
    assert statuses == {"no_hourly"}
