"""Fetching documents and flattening leagues, against rows written by hand.

Leagues, managers and responses are made up for the tests.
"""

from __future__ import annotations

import http.client
import io
import json
import urllib.error
from datetime import datetime
from pathlib import Path

from builders import RawDocs, frame, write_tables

from gaffer import jobs
from gaffer.operators.registry import league_groups, refresh_requests
from gaffer.sources.fetch import HttpTransport, fetch_documents, land_documents

LEAGUE = {
    "league": {"admin_entry": 11, "closed": True, "draft_dt": "2026-08-10T18:30:00Z", "name": " Sunday Cup", "start_event": 1},
    "league_entries": [
        {"entry_id": 11, "entry_name": "Reds", "id": 501, "player_first_name": "Ana", "player_last_name": None},
        {"entry_id": None, "entry_name": "Nobody", "id": 502},
    ],
}


def folder_transport(folder: str):
    """Answers from files named after the path; a missing file is a 404."""

    def get(path: str) -> tuple[int, str]:
        file = Path(folder, path.strip("/").replace("/", "_"))
        return (200, file.read_text()) if file.exists() else (404, '{"detail":"Not found."}')

    return get


def test_fetch_lands_good_and_failed_responses(spark, scratch):
    for k in range(0, 100, 2):
        Path(scratch, f"entry_{k}").write_text(json.dumps({"entry": {"id": k}}))
    requests = spark.createDataFrame([("entry", k, f"/entry/{k}") for k in range(100)], "kind string, manager_id long, path string")
    landed = land_documents(fetch_documents(requests, folder_transport(scratch), partitions=2), f"{scratch}/landed").collect()
    assert len({r.doc_id for r in landed}) == len(landed) == 100
    for row in landed:
        good = row.manager_id % 2 == 0
        assert row.status == (200 if good else 404)
        assert json.loads(row.body) == ({"entry": {"id": row.manager_id}} if good else {"detail": "Not found."})
        assert (row.kind, row.league_id, row.gameweek) == ("entry", None, None)


def test_a_response_cut_off_in_transfer_is_a_failed_fetch(monkeypatch):
    """The answers are made up for the test; no connection is opened."""

    class Wire:
        def __init__(self, sent: bytes):
            self.sent = sent

        def makefile(self, *_):
            return io.BytesIO(self.sent)

    def answer(sent: bytes):
        def opened(*_, **__):
            response = http.client.HTTPResponse(Wire(sent))
            response.begin()
            if response.status != 200:
                raise urllib.error.HTTPError("u", response.status, "bad", response.headers, response)
            return response

        monkeypatch.setattr("urllib.request.urlopen", opened)
        return HttpTransport("http://data.invalid")("/entry/1")

    head = b"HTTP/1.1 %d X\r\nContent-Length: 9\r\n\r\n"
    assert answer(head % 200 + b'{"a": 12}') == (200, '{"a": 12}')
    assert answer(head % 404 + b"not found") == (404, "not found")
    status, error = answer(head % 200 + b'{"a"')
    assert status == 0 and "IncompleteRead" in error
    assert answer(head % 503 + b"bus")[0] == 503
    assert answer(b"rubbish\r\n")[0] == 0


def test_leagues_and_members_come_from_the_newest_document(spark, scratch):
    docs = RawDocs()
    older = {"league": {"name": "Old name"}, "league_entries": [{"entry_id": 99, "id": 1}]}
    docs.add("league", older, league_id=7, minutes=0)
    docs.add("league", LEAGUE, league_id=7, minutes=5, copies=2)
    docs.add("league", '{"detail":"Not found."}', league_id=7, minutes=9, status=404)
    folder = write_tables(spark, f"{scratch}/tables", raw_docs=docs.rows)

    [league] = jobs.flatten_leagues(spark, folder).collect()
    assert (league.league_id, league.admin_entry, league.closed, league.league_name) == (7, 11, True, " Sunday Cup")
    assert (league.start_event, league.stop_event, league.scoring) == (1, 0, "")
    assert league.draft_dt.replace(tzinfo=None) == datetime(2026, 8, 10, 18, 30)

    [member] = jobs.flatten_members(spark, folder).collect()
    assert (member.league_id, member.manager_id, member.member_id, member.team_name) == (7, 11, 501, "Reds")
    assert (member.first_name, member.last_name, member.joined_time) == ("Ana", "", None)


def test_refresh_requests_each_document_once(spark):
    both_leagues = [(11, "Reds", 1, None, "Ana", None, None, 1, league) for league in (7, 8)]
    members = frame(spark, "members", [*both_leagues, (12, "Blues", 2, None, "Bo", None, None, 2, 7)])
    rows = refresh_requests(members, 2).collect()
    found = {(r.kind, r.manager_id, r.gameweek) for r in rows}
    squads = {("picks", m, g) for m in (11, 12) for g in (1, 2)}
    assert found == {("entry", 11, None), ("entry", 12, None), ("live", None, 1), ("live", None, 2)} | squads
    assert len({r.path for r in rows}) == len(rows) == len(found)


def test_chains_of_leagues_form_one_group(spark):
    """League k shares manager k with league k + 1; the odd ones are known from league documents only."""
    ids = "league_id long, manager_id long"
    chain = [(k + d, 1000 + k) for k in range(1, 300) for d in (0, 1)]
    chain = [((k * 5) % 301, m) for k, m in chain]  # neighbours in the chain have distant ids
    registry = spark.createDataFrame([*chain[::2], (900, 5), (None, 6), (901, None)], ids)
    documents = spark.createDataFrame([*chain[1::2], chain[0], (900, 5)], ids)
    entries = [(5, '{"entry": {"league_set": [900, 902, null, "x"]}}'), (7, '{"entry": {}}'), (None, '{"entry": {"league_set": [903]}}')]
    entry_docs = spark.createDataFrame(entries, "manager_id long, body string").selectExpr("manager_id", "parse_json(body) AS doc")
    found = {r.league_id: tuple(r)[1:] for r in league_groups(registry, documents, entry_docs).collect()}
    assert found == {k: (1, 300, 299) for k in range(1, 301)} | {900: (900, 2, 1), 902: (900, 2, 1)}
