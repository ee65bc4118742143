"""The geocoder's answers are made up, and the databases live inside the session's JVM. No port is opened."""

import io
import json
from dataclasses import replace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from tallydeck.cli import main
from tallydeck.sources.geocoder import Geocoder
from tests.samples import at, make_place, make_request, make_session

URL = "https://geocoder.invalid/api"
WEBSITES = "site-main,site-app"


@pytest.fixture
def network(monkeypatch):
    """Plays back a list of statuses and errors in place of the network, and records the calls and pauses."""
    script, calls, pauses = [], [], []

    def urlopen(url, timeout):
        calls.append(url)
        outcome = script.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        body = io.BytesIO(f"body {outcome}".encode())
        if outcome >= 400:
            raise HTTPError(url, outcome, "refused", {}, body)
        return addinfourl(body, {}, url, outcome)

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    monkeypatch.setattr("tallydeck.sources.geocoder.sleep", pauses.append)
    return script, calls, pauses


@pytest.mark.parametrize(
    ("outcomes", "answer"),
    [
        ([200], "body 200"),
        ([404], "body 404"),
        ([TimeoutError(), 429, 200], "body 200"),
        ([500, 503, ConnectionError()], "body 503"),
        ([TimeoutError()] * 3, None),
        ([KeyError("token"), ValueError(), 200], "body 200"),
    ],
)
def test_only_passing_failures_are_tried_again_after_growing_pauses(
    network, outcomes, answer
):
    script, calls, pauses = network
    script.extend(outcomes)
    assert Geocoder(f"{URL}?lang=fr").ask("L'Haÿ & co") == answer
    assert calls == [f"{URL}?lang=fr&q=L%27Ha%C3%BF+%26+co&limit=1"] * len(outcomes)
    assert pauses == [0.5, 1.0][: len(outcomes) - 1]
