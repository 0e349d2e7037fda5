"""Live calls to the two endpoints of each location, over any transport.

A request is a row `location_name, endpoint, url, latitude, longitude, current, timezone`. A transport
takes a table of requests and returns it with `requested_at, status, elapsed_ms, body, error` for each
one: over HTTP (`over_http`), or from recorded exchanges. What it returns is judged like recorded calls.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import presets
from . import api as A
from . import tables as TB

Transport = Callable[[DataFrame], DataFrame]
#: Status, elapsed milliseconds, body and transport error of one GET.
Answer = tuple[int | None, int, str | None, str | None]

SENT = ("latitude", "longitude", "current", "timezone")
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("location_name", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("current", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)
ANSWER_SCHEMA = T.StructType(
    [
        *REQUEST_SCHEMA.fields,
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def get(url: str, timeout_s: float) -> Answer:
    """GET a URL; a failure of any kind becomes an answer, never an exception."""
    start = time.monotonic()
    status = body = error = None
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as response:
            status, body = response.status, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as failure:
        status, body = failure.code, failure.read().decode("utf-8", "replace") if failure.fp else None
    except Exception as failure:
        error = f"{type(failure).__name__}: {failure}"
    return status, int((time.monotonic() - start) * 1000), body, error


def over_http(fetch: Callable[[str, float], Answer] = get, *, callers: int | None = None, timeout_ms: int = presets.HTTP_TIMEOUT_MS) -> Transport:
    """A transport that makes each request from an executor; `callers` bounds how many run at once."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            answers = []
            for row in requests.to_dict("records"):
                query = urllib.parse.urlencode({name: row[name] for name in SENT}, safe=",")
                asked = pd.Timestamp.now(tz="UTC")
                answers.append((asked, *fetch(f"{row['url']}?{query}", timeout_ms / 1000)))
            columns = ["requested_at", "status", "elapsed_ms", "body", "error"]
            found = pd.DataFrame(answers, columns=columns, index=requests.index).astype({"status": "Int32", "elapsed_ms": "Int32"})
            yield pd.concat([requests, found], axis=1)

    def send(requests: DataFrame) -> DataFrame:
        dealt = requests.repartition(callers) if callers else requests
        return dealt.select(*REQUEST_SCHEMA.names).mapInPandas(call, ANSWER_SCHEMA)

    return send


def requests_to(endpoint: str, locations: DataFrame, addresses: Mapping[str, str]) -> DataFrame:
    """One request per location to an endpoint at its configured address."""
    return locations.select(
        F.col("name").alias("location_name"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(addresses[endpoint]).alias("url"),
        "latitude",
        "longitude",
        F.lit(",".join(presets.ENDPOINT_VARIABLES[endpoint])).alias("current"),
        F.lit("UTC").alias("timezone"),
    )


def call_endpoints(accepted: DataFrame, run_id: int, transport: Transport, addresses: Mapping[str, str] = presets.ENDPOINT_BASE_URLS) -> DataFrame:
    """The exchanges of one run: a forecast call per location, then air quality where the forecast succeeded.

    Answers are stored in the checkpoint folder as they come, so nothing that reads them later makes a
    request again. Only a task that is lost before its answers are stored calls anew.
    """
    TB.scratch_root(accepted.sparkSession)
    forecasts = transport(requests_to(presets.FORECAST_ENDPOINT, accepted, addresses)).checkpoint(eager=True)
    good = A.judge(forecasts).where(F.col("verdict").isNull()).select(F.col("location_name").alias("name"))
    reached = accepted.join(good, "name", "left_semi")
    air = transport(requests_to(presets.AIR_QUALITY_ENDPOINT, reached, addresses)).checkpoint(eager=True)
    number = F.xxhash64(F.lit(run_id), "location_name", "endpoint")
    return forecasts.unionByName(air).withColumns({"run_id": F.lit(run_id).cast("bigint"), "response_id": number})
