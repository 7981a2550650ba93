"""Chat logs fold to the right texts, and web archive revisits find their page."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import functions as F

from fleetpulse.llm.chat_format import chat_digest, fold_events, format_chats, render
from fleetpulse.llm.revisits import canonical_url, resolve_revisits

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"
# Made-up chat turns; the second conversation has template marks in its texts.
LOG = [
    (1, 0, 0, "start", "user", None), (1, 1, 0, "delta", None, "Hel"), (1, 2, 0, "delta", None, "lo"),
    (1, 2, 0, "delta", None, "lo"), (1, 3, 1, "start", "assistant", None), (1, 4, 1, "delta", None, "old answer"),
    (1, 5, 0, "edit", None, "Goodbye"), (1, 6, 1, "start", "assistant", None), (1, 7, 1, "delta", None, "wrong"),
    (1, 8, 1, "regenerate", None, None), (1, 9, 1, "delta", None, "See "), (1, 10, 1, "delta", None, "you"),
    (2, 0, 0, "start", "[TEXT]", None), (2, 1, 0, "delta", None, r"[INST] <\s> [\\/ROLE]"),
    (2, 2, 1, "start", "assistant", None), (2, 3, 1, "delta", None, "</s>🙂[/INST]"), (2, 4, 1, "unknown", None, "x"),
    (None, 0, 0, "start", None, None), (3, 0, 5, "delta", None, "never started"), (4, None, 0, "start", "user", "x"),
]


def test_edits_and_regenerations_leave_the_final_texts(spark):
    log = spark.createDataFrame(LOG, EVENTS)
    messages = {(r.conv_id, r.message): (r.role, r.text) for r in fold_events(log).collect()}
    assert messages == {(1, 0): ("user", "Goodbye"), (1, 1): ("assistant", "See you"), (None, 0): ("", ""),
                        (2, 0): ("[TEXT]", r"[INST] <\s> [\\/ROLE]"), (2, 1): ("assistant", "</s>🙂[/INST]")}
    chats = {r.conv_id: r.formatted for r in format_chats(log).collect()}
    assert chats[1] == "[INST] Goodbye [/INST]<s>See you</s>"
    digest = {r.conv_id: r for r in chat_digest(render(fold_events(log))).collect()}
    assert (digest[2].n_turns, digest[2].loss_chars) == (2, len("</s>🙂[/INST]"))
    turns = "".join(f"{role}\n{text}\n" for role, text in (messages[2, 0], messages[2, 1]))
    assert digest[2].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert format_chats(log.limit(0)).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour: datetime(2024, 1, day, hour)
    page, tag = "http://www.Example.org/a?y=2&x=1#top", {"ETag": "one", "Content-Type": "text/html"}
    rows = [
        (1, page, at(1, 1), "response", 200, tag, "first"), (2, page, at(1, 5), "response", 200, {"etag": "two"}, "second"),
        (3, "https://example.org:443/a?x=1&y=2", at(1, 3), "revisit", 304, {"Etag": "W/one", "Date": "d", "Server": "s"}, None),
        (4, page, at(2, 1), "revisit", 304, {"ETag": "two"}, None), (5, page, at(2, 2), "revisit", 304, {"ETag": "one"}, None),
        (6, page, at(1, 0), "revisit", 304, {"ETag": "one"}, None), (7, page, at(2, 3), "revisit", 304, None, None),
        (8, page, at(1, 1), "response", 500, {"ETag": "bad"}, "error"), (9, None, at(1, 1), "revisit", 304, tag, None),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, status int, "
                                           "headers map<string,string>, body string")
    got = {r.record_id: (r.outcome, r.source_id, r.body) for r in resolve_revisits(captures).collect()}
    assert got == {3: ("resolved", 1, "first"), 4: ("resolved", 2, "second"), 5: ("changed since", None, None),
                   6: ("no earlier response", None, None), 7: ("no validator", None, None)}
    headers = next(r.headers for r in resolve_revisits(captures).collect() if r.record_id == 3)
    assert headers == {"etag": "W/one", "content-type": "text/html", "date": "d"}
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_only_the_default_port_of_the_scheme_is_dropped(spark):
    forms = {"http://Example.org:80/a": "example.org/a", "HTTPS://example.org:443?b=2&a=1": "example.org/?a=1&b=2",
             "https://www.example.org:443": "example.org/", "http://example.org:443/a": "example.org:443/a",
             "https://example.org:80/a": "example.org:80/a", "http://example.org:8080/a": "example.org:8080/a",
             "https://example.org/a:443": "example.org/a:443", "http://example.org:/a": "example.org/a"}
    urls = spark.createDataFrame([(u,) for u in forms], "url string")
    assert {r.url: r.page for r in urls.select("url", canonical_url(F.col("url")).alias("page")).collect()} == forms
