"""Asking an outside geocoder about cities, from the executors."""

import logging
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from time import sleep
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urlencode

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)

# Tasks need this module, so it travels with them and executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def http_get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
    """The status and body of a GET request, whatever the status."""
    try:
        with request.urlopen(url, timeout=timeout_seconds) as answer:
            return answer.status, answer.read()
    except HTTPError as refusal:
        return refusal.code, refusal.read()


@dataclass(frozen=True)
class Geocoder:
    """A service that answers ``GET url?q=<city>&limit=1`` with GeoJSON.

    At most ``connections`` calls are under way at once, however large the cluster. ``transport`` makes one call;
    replace it to add authentication or a proxy.
    """

    url: str
    connections: int = 8
    timeout_seconds: float = 10.0
    attempts: int = 3
    backoff_seconds: float = 0.5
    transport: Callable[[str, float], tuple[int, bytes]] = http_get

    def ask(self, city: str) -> str | None:
        """The raw answer about the best match for a city, or ``None`` if no call got one.

        Whatever the transport raises, throttling and server errors are tried again after growing pauses.
        """
        url = f"{self.url}{'&' if '?' in self.url else '?'}{urlencode({'q': city, 'limit': 1})}"
        text = None
        for attempt in range(self.attempts):
            if attempt:
                sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url, self.timeout_seconds)
                text = body.decode(errors="replace")
            except Exception as error:
                logger.warning("Call %d about %r failed: %s", attempt + 1, city, error)
                continue
            if (
                status != HTTPStatus.TOO_MANY_REQUESTS
                and status < HTTPStatus.INTERNAL_SERVER_ERROR
            ):
                break
        return text

    def ask_all(self, cities: DataFrame) -> DataFrame:
        """``city``, ``fetched_at`` and ``response_json`` for each distinct city.

        Every action on the result calls the service again, so write it out once and read it back.
        """

        def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [
                    (city, datetime.now(UTC).replace(tzinfo=None), self.ask(city))
                    for city in batch["city"]
                ]
                yield pd.DataFrame(
                    rows, columns=["city", "fetched_at", "response_json"]
                )

        work = cities.select("city").distinct().repartition(self.connections, "city")
        return work.mapInPandas(
            answers, "city string, fetched_at timestamp_ntz, response_json string"
        )
