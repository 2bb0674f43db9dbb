"""Builders of small input tables for unit tests (made-up rows)."""

from __future__ import annotations

from playlake.schemas import CATALOG_SONGS_SCHEMA, CSV_EVENTS_SCHEMA, LOG_EVENTS_SCHEMA

_EVENT_DEFAULTS = {
    "artist": None, "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": 0,
    "lastName": "Lee", "length": None, "level": "free", "location": "Springfield, IL", "method": "PUT",
    "page": "Home", "registration": 1.7e12, "sessionId": 1, "song": None, "status": 200,
    "ts": 1541000000000, "userAgent": "agent", "userId": "1",
}


def events(spark, rows):
    """Activity-log rows; each dict gives source_file, line_no and any fields that differ from defaults."""
    out = []
    for i, r in enumerate(rows):
        full = dict(_EVENT_DEFAULTS, source_file="log_data/2018/11/2018-11-01-n000-events.json", line_no=i + 1)
        if r.get("page") == "NextSong":
            full.update(song="Song", artist="Band", length=200.0)
        full.update(r)
        out.append(tuple(full[f.name] for f in LOG_EVENTS_SCHEMA.fields))
    return spark.createDataFrame(out, LOG_EVENTS_SCHEMA)


def play(**kw):
    return dict(page="NextSong", **kw)


_SONG_DEFAULTS = {
    "num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
    "artist_location": "", "artist_name": "Band", "song_id": "SO1", "title": "Song", "duration": 200.0,
    "year": 0,
}


def catalog(spark, rows):
    """Catalog rows; each dict gives the fields that differ from defaults."""
    out = []
    for i, r in enumerate(rows):
        full = dict(_SONG_DEFAULTS, source_file=f"song_data/A/A/A/TR{i:04d}.json", record_no=0)
        full.update(r)
        out.append(tuple(full[f.name] for f in CATALOG_SONGS_SCHEMA.fields))
    return spark.createDataFrame(out, CATALOG_SONGS_SCHEMA)


_CSV_DEFAULTS = {
    "artist": "Band", "auth": "Logged In", "firstName": "Ann", "gender": "F", "itemInSession": "0",
    "lastName": "Lee", "length": "200.5", "level": "free", "location": "Springfield, IL", "method": "PUT",
    "page": "NextSong", "registration": "1.54111E+12", "sessionId": "1", "song": "Song", "status": "200",
    "ts": "1.54111E+12", "userId": "1",
}


def csv_events(spark, rows):
    out = []
    for i, r in enumerate(rows):
        full = dict(_CSV_DEFAULTS, source_file="event_data/2018-11-01-events.csv", line_no=i + 2)
        full.update(r)
        out.append(tuple(full[f.name] for f in CSV_EVENTS_SCHEMA.fields))
    return spark.createDataFrame(out, CSV_EVENTS_SCHEMA)
