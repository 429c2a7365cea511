"""Network test doubles for verifying which hosts are probed."""

import math

from pyspark.sql import DataFrame, SparkSession

from certfleet.operators.probing import RecordedNetwork
from certfleet.sources import schemas
from tests.support.rows import NOW, create_df, collect_sorted_rows


class SpyNetwork:
    """A RecordedNetwork wrapper that tracks probed hostnames and can simulate an outage."""

    def __init__(self, spark: SparkSession, responses: list[dict]):
        self._recording = RecordedNetwork(
            create_df(spark, schemas.ENDPOINT_REPLIES, responses), NOW
        )
        self.probed: list[str] = []
        self.calls_until_down = math.inf

    def probe(self, hosts_df: DataFrame) -> DataFrame:
        if self.calls_until_down == 0:
            raise ConnectionError("the network is down")
        self.calls_until_down -= 1
        self.probed += [
            hostname for (hostname,) in collect_sorted_rows(hosts_df, "hostname")
        ]
        return self._recording.probe(hosts_df)
